"""Jobs over the city deliveries, at city level or summarised per state.

Most jobs read the *current* row of every city (``current_city_rows``: one
shuffle on ``city_code``, partial aggregation first) carrying only the columns
they use. Per-state summaries are hash aggregations with map-side partial
aggregation, so a state that holds a large share of the cities is reduced in
every map task before its rows meet. Subtotals (rollups) and shares are taken
over the already-aggregated rows, never over the raw feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reportkit.functions.parsing import is_blank, parse_decimal_comma, parse_grouped_number
from reportkit.functions.rates import ratio
from reportkit.operators.dedup import CURRENT_CITIES_SQL, current_city_rows, pick_per_key
from reportkit.operators.nearby import EARTH_RADIUS_KM, great_circle_km, nearest_places
from reportkit.operators.relational import flag_order, top_k_per_group, zero_fill
from reportkit.operators.reuse import scratch_path, stored
from reportkit.sources.tables import CITY_STATS_SCHEMA, city_stats

CURRENT_ORDER_COLUMNS = ["reference_year", "delivered_at", "source_file"]


def current_cities(spark: SparkSession, base: str, columns: list[str]) -> DataFrame:
    """Current row of every city with ``columns`` (``city_code`` always included)."""
    cities = city_stats(spark, base)
    keep = ["city_code"] + [c for c in columns if c != "city_code"]
    needed = keep + [c for c in CURRENT_ORDER_COLUMNS if c not in keep]
    return current_city_rows(cities.select(*needed), keep)


CURRENT_COLUMNS = ["city_code", "city", "state", "reference_year", "delivered_at", "pop_gdp",
                   "post_offices", "source_file"]


def city_stats_current(spark: SparkSession, base: str) -> DataFrame:
    """Merge the deliveries into a persistent current table; one row per city.

    The table (under the checkpoint folder) keeps the newest reference year,
    then the latest delivery, of every city; merging the same deliveries
    again, or in other batches, gives the same table.
    """
    from reportkit.streaming.city_feed import merge_deliveries

    table = merge_deliveries(spark, scratch_path(spark, "city_stats_current"), city_stats(spark, base))
    return table.select(*CURRENT_COLUMNS)


def capitals(current: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Each state's capital row: highest flag, NULL flags last, smallest city, smallest code.

    Returns ``state, capital, flag, flagged`` plus ``carry`` columns of that row.
    """
    carry = carry or []
    chosen = F.min_by(F.struct(F.col("city").alias("capital"), F.col("is_capital").alias("flag"),
                               *[F.col(c) for c in carry]),
                      flag_order("is_capital", "city", "city_code"))
    return (current.groupBy("state")
            .agg(chosen.alias("c"), F.count_if(F.col("is_capital") == 1).alias("flagged"))
            .select("state", "c.capital", "c.flag", "flagged", *[F.col(f"c.{x}") for x in carry]))


def state_capital(spark: SparkSession, base: str) -> DataFrame:
    """Each state's capital by the flag rule, its flag, and how many current cities are flagged."""
    current = current_cities(spark, base, ["city", "state", "is_capital"])
    return capitals(current)


def city_gdp_parsed(spark: SparkSession, base: str) -> DataFrame:
    """Every delivered row with its GDP text parsed as a decimal-comma or decimal-dot number."""
    cities = city_stats(spark, base)
    return cities.select("city_code", "delivered_at", "gdp_text", parse_decimal_comma("gdp_text").alias("gdp"))


def city_area_parsed(spark: SparkSession, base: str) -> DataFrame:
    """Every delivered row with its area text parsed after dropping thousands commas."""
    cities = city_stats(spark, base)
    return cities.select("city_code", "delivered_at", "area_text",
                         parse_grouped_number("area_text").alias("area_km2"))


def store_counts_zero_filled(spark: SparkSession, base: str) -> DataFrame:
    """Current cities with missing restaurant and supermarket counts read as zero."""
    current = current_cities(spark, base, ["state", "mcdonalds", "walmart", "hotels"])
    return zero_fill(current, ["mcdonalds", "walmart"]).select("city_code", "state", "mcdonalds", "walmart", "hotels")


def capital_distance(spark: SparkSession, base: str) -> DataFrame:
    """Distance from every current city to its state's capital.

    The capitals are one row per state; the join lets adaptive execution
    broadcast that side when its measured size is small and fall back to a
    shuffle join (with skew splitting) when it is not.
    """
    current = current_cities(spark, base, ["city", "state", "is_capital", "latitude", "longitude"])
    caps = capitals(current, ["city_code", "latitude", "longitude"]).select(
        "state", F.col("city_code").alias("capital_code"),
        F.col("latitude").alias("cap_lat"), F.col("longitude").alias("cap_lon"))
    joined = current.join(caps, "state")
    return joined.select(
        "city_code", "state", "city", "capital_code",
        great_circle_km(F.col("latitude"), F.col("longitude"), F.col("cap_lat"), F.col("cap_lon"))
        .alias("distance_km"))


def top_cities_per_state(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """The three most populous current cities of each state, ties by city code."""
    current = current_cities(spark, base, ["city", "state", "pop_gdp"]).filter(F.col("pop_gdp").isNotNull())
    ranked = top_k_per_group(current, ["state"], [F.col("pop_gdp").desc(), F.col("city_code").asc()], k)
    return ranked.select("state", F.col("rank").cast("int").alias("rank"), "city_code", "city", "pop_gdp")


def gdp_scale_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Cities whose GDP is about a thousand times off their GDP per person."""
    current = current_cities(spark, base, ["state", "city", "gdp_text", "pop_gdp", "gdp_capita"])
    typed = current.select("city_code", "state", "city",
                           parse_decimal_comma("gdp_text").cast("double").alias("gdp"),
                           "pop_gdp", "gdp_capita")
    usable = typed.filter((F.col("gdp") > 0) & (F.col("pop_gdp") > 0) & (F.col("gdp_capita") > 0))
    implied = F.col("gdp") * F.lit(1000.0) / F.col("pop_gdp").cast("double")
    flagged = usable.withColumn("ratio", F.col("gdp_capita") / implied)
    return flagged.filter((F.col("ratio") >= 100) | (F.col("ratio") <= 0.01))


def state_gdp_repaired(spark: SparkSession, base: str) -> DataFrame:
    """State GDP with the source's thousandfold scale errors repaired, beside the GDP as delivered.

    A city's own GDP per person tells whether its GDP is about a thousand times off.
    """
    current = current_cities(spark, base, ["state", "gdp_text", "pop_gdp", "gdp_capita"])
    gdp, pop, capita = F.col("gdp"), F.col("pop_gdp"), F.col("gdp_capita")
    usable = (gdp > 0) & (pop > 0) & (capita > 0)
    stated = F.when(usable, capita / (gdp.cast("double") * F.lit(1000.0) / pop.cast("double")))
    typed = current.withColumn("gdp", parse_decimal_comma("gdp_text")).withColumn("ratio", stated)
    wide = gdp.cast("decimal(28,5)")
    fixed = (F.when(F.col("ratio") >= 100, wide * F.lit(1000)).when(F.col("ratio") <= 0.01, wide / F.lit(1000))
             .otherwise(wide).cast("decimal(28,5)"))
    sums = typed.groupBy("state").agg(
        F.count_if((F.col("ratio") >= 100) | (F.col("ratio") <= 0.01)).alias("repaired"),
        F.sum("pop_gdp").alias("pop_2016"), F.sum("gdp").cast("double").alias("gdp_2016"),
        F.sum(fixed).cast("double").alias("gdp_repaired"))
    return sums.withColumn("gdp_capita", ratio("gdp_repaired", "pop_2016", 1000.0))


HISTORY_COLUMNS = ["reference_year", "city", "state", "pop_gdp", "post_offices", "source_file"]


def city_versions(cities: DataFrame) -> DataFrame:
    """Every row that was ever a city's current one, with the period in which it was.

    A row becomes current when it is delivered, unless a newer reference year came before it,
    and stays so until the city's next such row. ``valid_to`` is null for the last one.
    """
    best = pick_per_key(cities, ["city_code", "delivered_at"],
                        [-F.col("reference_year").cast("long"), F.col("source_file")], HISTORY_COLUMNS)
    by_time = Window.partitionBy("city_code").orderBy("delivered_at")
    newest = F.max("reference_year").over(by_time)
    versions = best.withColumn("_newest", newest).where("reference_year = _newest")
    return versions.select("city_code", F.col("delivered_at").alias("valid_from"),
                           F.lead("delivered_at").over(by_time).alias("valid_to"), *HISTORY_COLUMNS)


def city_stats_history(spark: SparkSession, base: str) -> DataFrame:
    """The published versions of every city's figures with their periods of validity."""
    return city_versions(city_stats(spark, base)).select(
        "city_code", "valid_from", "valid_to", "reference_year", "city", "state", "pop_gdp", "post_offices",
        "source_file")


def nearest_bank_branch(spark: SparkSession, base: str) -> DataFrame:
    """For every city without a bank branch, the nearest city that has one."""
    current = stored(current_cities(spark, base, ["state", "city", "bank_private", "bank_public",
                                                  "latitude", "longitude"]), "cities")
    banks = F.greatest(F.coalesce("bank_private", F.lit(0)), F.coalesce("bank_public", F.lit(0)))
    placed = current.where("latitude IS NOT NULL AND longitude IS NOT NULL")
    nearest = nearest_places(placed.where(banks <= 0), placed.where(banks > 0), "city_code")
    return current.where(banks <= 0).join(nearest, "city_code", "left").select(
        "city_code", "state", "city", F.col("target").alias("bank_city_code"), "distance_km")


def null_profile(df: DataFrame) -> DataFrame:
    """Nulls and blank texts per column of ``df`` in one aggregation pass.

    Output ``column_name, rows, nulls, blanks``; blanks is 0 for non-text columns.
    """
    aggs = [F.count("*").alias("rows")]
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"n_{field.name}"))
        if isinstance(field.dataType, T.StringType):
            aggs.append(F.count_if(is_blank(c)).alias(f"b_{field.name}"))
    totals = df.agg(*aggs)
    entries = [F.struct(F.lit(f.name).alias("column_name"), F.col(f"n_{f.name}").alias("nulls"),
                        (F.col(f"b_{f.name}") if isinstance(f.dataType, T.StringType) else F.lit(0).cast("long"))
                        .alias("blanks"))
               for f in df.schema.fields]
    return totals.select("rows", F.explode(F.array(*entries)).alias("e")).select(
        "e.column_name", "rows", "e.nulls", "e.blanks")


def city_null_profile(spark: SparkSession, base: str) -> DataFrame:
    """Rows, NULLs and blank texts for every column of the raw deliveries."""
    return null_profile(city_stats(spark, base))


def duplicate_city_rows(spark: SparkSession, base: str) -> DataFrame:
    """Rows delivered more than once unchanged (equal in every column, NULLs equal)."""
    cities = city_stats(spark, base)
    copies = cities.groupBy(*cities.columns).agg(F.count("*").alias("copies")).filter(F.col("copies") >= 2)
    return copies.select("city_code", "reference_year", "delivered_at", "source_file", "copies")


def national_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Per state and national totals; the rollup runs over one row per state."""
    current = current_cities(spark, base, ["state", "pop_gdp", "post_offices"])
    per_state = current.groupBy("state").agg(
        F.count("*").alias("n"), F.sum("pop_gdp").alias("p"), F.sum("post_offices").alias("o"))
    rolled = per_state.rollup("state").agg(
        F.sum("n").alias("cities"), F.sum("p").alias("pop_2016"), F.sum("o").alias("post_offices_ct"),
        F.grouping("state").alias("g"))
    return rolled.select(F.when(F.col("g") == 1, "national").otherwise("state").alias("level"),
                         "state", "cities", "pop_2016", "post_offices_ct")


def state_sector_mix(spark: SparkSession, base: str) -> DataFrame:
    """Per state and main economic sector: current cities and their share of the state."""
    current = current_cities(spark, base, ["state", "gva_main"])
    pairs = current.groupBy("state", "gva_main").agg(F.count("*").alias("cities"))
    state_total = F.sum("cities").over(Window.partitionBy("state"))
    return pairs.withColumn("share_pct", F.col("cities") / state_total * F.lit(100.0))


def rural_urban_breakdown(spark: SparkSession, base: str) -> DataFrame:
    """Per state and rural-urban typology: current cities and population."""
    current = current_cities(spark, base, ["state", "rural_urban", "pop_gdp"])
    return current.groupBy("state", "rural_urban").agg(
        F.count("*").alias("cities"), F.sum("pop_gdp").alias("pop_2016"))


def tourism_region_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per state and tourism region: cities, hotels, beds and the best category."""
    current = current_cities(spark, base, ["state", "tourism_region", "tourism_category", "hotels", "beds"])
    return (current.filter(F.col("tourism_region").isNotNull())
            .groupBy("state", "tourism_region")
            .agg(F.count("*").alias("cities"), F.sum("hotels").alias("hotels"),
                 F.sum("beds").alias("beds"), F.min("tourism_category").alias("best_category")))


IDHM_PARTS = ["idhm", "idhm_income", "idhm_longevity", "idhm_education"]


def idhm_weighted_by_state(spark: SparkSession, base: str) -> DataFrame:
    """Population-weighted development index per state, each part over its own usable rows."""
    current = current_cities(spark, base, ["state", "pop_resident", *IDHM_PARTS])
    weight = F.col("pop_resident")

    def weighted(part: str) -> Column:
        usable = F.col(part).isNotNull() & weight.isNotNull()
        return F.try_divide(F.sum(F.when(usable, F.col(part) * weight)),
                            F.sum(F.when(usable, weight)).cast("double")).alias(part)

    return current.groupBy("state").agg(
        F.count_if(F.col("idhm").isNotNull() & weight.isNotNull()).alias("cities_used"),
        *[weighted(p) for p in IDHM_PARTS])


def banks_per_100k(spark: SparkSession, base: str) -> DataFrame:
    """Private and public bank branches per 100,000 inhabitants in each state."""
    current = current_cities(spark, base, ["state", "bank_private", "bank_public", "pop_gdp"])
    per_state = current.groupBy("state").agg(
        F.sum(F.coalesce("bank_private", F.lit(0)) + F.coalesce("bank_public", F.lit(0))).alias("banks"),
        F.sum("pop_gdp").alias("pop_2016"))
    return per_state.withColumn("banks_100k_inh", ratio("banks", "pop_2016", 100000.0))


def restatement_impact(spark: SparkSession, base: str) -> DataFrame:
    """How corrections changed each state's population against first deliveries.

    The first and the current row of every city come out of one aggregation
    on ``city_code``.
    """
    cities = city_stats(spark, base).select("city_code", "state", "pop_gdp", *CURRENT_ORDER_COLUMNS)
    current = F.struct((-F.col("reference_year").cast("long")).alias("o1"),
                       (-F.unix_micros("delivered_at")).alias("o2"), F.col("source_file").alias("o3"),
                       "state", "delivered_at", "pop_gdp")
    per_city = cities.groupBy("city_code").agg(
        F.min(F.struct("delivered_at", "pop_gdp")).alias("first"),
        F.min(current).alias("cur"))
    per_state = per_city.groupBy(F.col("cur.state").alias("state")).agg(
        F.count("*").alias("cities"),
        F.count_if(F.col("cur.delivered_at") != F.col("first.delivered_at")).alias("restated"),
        F.sum("first.pop_gdp").alias("pop_first"),
        F.sum("cur.pop_gdp").alias("pop_current"))
    return per_state.withColumn("delta", F.col("pop_current") - F.col("pop_first"))


def gdp_capita_quantiles_approx(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of city GDP per person per state (rank error ``1/accuracy``)."""
    current = current_cities(spark, base, ["state", "gdp_capita"]).filter(F.col("gdp_capita").isNotNull())
    q = F.percentile_approx("gdp_capita", [0.5, 0.9], accuracy)
    return (current.groupBy("state").agg(F.count("*").alias("cities"), q.alias("q"))
            .select("state", "cities", F.col("q")[0].alias("median_gdp_capita"),
                    F.col("q")[1].alias("p90_gdp_capita")))


# ---------------------------------------------------------------------------
# Typed ingest with a quarantine.

INGEST_COLUMNS = ["city_code", "city", "state", "reference_year", "delivered_at", "source_file",
                  "gdp", "area_km2"]


def split_parseable(cities: DataFrame) -> DataFrame:
    """Add ``gdp``, ``area_km2`` and ``failing``: the text columns that did not parse, or NULL."""
    gdp = parse_decimal_comma("gdp_text")
    area = parse_grouped_number("area_text")
    bad_gdp = ~is_blank("gdp_text") & gdp.isNull()
    bad_area = ~is_blank("area_text") & area.isNull()
    failing = F.concat_ws(",", F.when(bad_gdp, F.lit("gdp_text")), F.when(bad_area, F.lit("area_text")))
    return cities.select("*", gdp.alias("gdp"), area.alias("area_km2"),
                         F.when(failing != "", failing).alias("failing"))


def ingest_cities(spark: SparkSession, source: str, table: str, quarantine: str) -> dict[str, int]:
    """Read deliveries at ``source`` with the declared schema; write clean rows and quarantine.

    Clean rows keep every delivered column unchanged plus ``gdp`` and
    ``area_km2``; quarantined rows keep every delivered column plus
    ``failing_column``. Neither output may exist yet. Parsing is cheap, so each
    output scans the input itself. Returns both row counts; together they equal
    the input rows.
    """
    split = split_parseable(spark.read.schema(CITY_STATS_SCHEMA).parquet(source))
    split.filter(F.col("failing").isNull()).drop("failing").write.parquet(table)
    (split.filter(F.col("failing").isNotNull()).drop("gdp", "area_km2")
     .withColumnRenamed("failing", "failing_column").write.parquet(quarantine))
    return {"clean": spark.read.parquet(table).count(),
            "quarantined": spark.read.parquet(quarantine).count()}


def city_stats_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Run the ingest into a fresh folder under the checkpoint folder; return the clean rows."""
    root = scratch_path(spark, "city_stats_ingest")
    ingest_cities(spark, f"{base.rstrip('/')}/city_stats.parquet", f"{root}/table", f"{root}/quarantine")
    return spark.read.parquet(f"{root}/table").select(*INGEST_COLUMNS)


def city_ingest_quality(spark: SparkSession, base: str) -> DataFrame:
    """Per delivery file: rows, rows the typed ingest keeps, and rows failing on GDP or area."""
    split = split_parseable(city_stats(spark, base).select("source_file", "gdp_text", "area_text"))
    failing = F.coalesce(F.col("failing"), F.lit(""))
    return split.groupBy("source_file").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("failing").isNull()).alias("clean"),
        F.count_if(failing.contains("gdp_text")).alias("bad_gdp"),
        F.count_if(failing.contains("area_text")).alias("bad_area"))


# ---------------------------------------------------------------------------
# DuckDB statements stating what the jobs above return.

_DEC = r"'^\s*([+-]?(\d+(\.\d*)?|\.\d+))\s*$'"


def _parse_sql(text: str) -> str:
    return f"CAST(CASE WHEN regexp_matches({text}, {_DEC}) THEN regexp_extract({text}, {_DEC}, 1) END AS DECIMAL(18,2))"


GDP_SQL = _parse_sql("replace(gdp_text, ',', '.')")
AREA_SQL = _parse_sql("replace(area_text, ',', '')")
_BLANK = r"'^\s*$'"

CITY_STATS_CURRENT_SQL = f"""
SELECT {", ".join(CURRENT_COLUMNS)} FROM ({CURRENT_CITIES_SQL})
"""

STATE_CAPITAL_SQL = f"""
SELECT state,
  arg_min(city, (is_capital IS NULL, -CAST(is_capital AS BIGINT), city, city_code)) AS capital,
  arg_min(is_capital, (is_capital IS NULL, -CAST(is_capital AS BIGINT), city, city_code)) AS flag,
  count(*) FILTER (WHERE is_capital = 1) AS flagged
FROM ({CURRENT_CITIES_SQL}) GROUP BY state
"""

CITY_GDP_PARSED_SQL = f"SELECT city_code, delivered_at, gdp_text, {GDP_SQL} AS gdp FROM city_stats"
CITY_AREA_PARSED_SQL = f"SELECT city_code, delivered_at, area_text, {AREA_SQL} AS area_km2 FROM city_stats"

STORE_COUNTS_ZERO_FILLED_SQL = f"""
SELECT city_code, state, coalesce(mcdonalds, 0) AS mcdonalds, coalesce(walmart, 0) AS walmart, hotels
FROM ({CURRENT_CITIES_SQL})
"""

CAPITAL_DISTANCE_SQL = f"""
WITH cur AS ({CURRENT_CITIES_SQL}),
cap AS (SELECT state,
  arg_min(city_code, (is_capital IS NULL, -CAST(is_capital AS BIGINT), city, city_code)) AS capital_code
  FROM cur GROUP BY state),
capc AS (SELECT cap.state, capital_code, latitude AS clat, longitude AS clon
  FROM cap JOIN cur ON cur.city_code = cap.capital_code)
SELECT cur.city_code, cur.state, cur.city, capc.capital_code,
  CASE WHEN latitude + longitude + clat + clon IS NOT NULL THEN 2 * {EARTH_RADIUS_KM} * asin(sqrt(least(1.0,
    pow(sin(radians(clat - latitude) / 2), 2)
    + cos(radians(latitude)) * cos(radians(clat)) * pow(sin(radians(clon - longitude) / 2), 2)))) END AS distance_km
FROM cur JOIN capc ON cur.state = capc.state
"""

TOP_CITIES_PER_STATE_SQL = f"""
SELECT * FROM (
  SELECT state, CAST(row_number() OVER (PARTITION BY state ORDER BY pop_gdp DESC, city_code ASC) AS INTEGER) AS rank,
    city_code, city, pop_gdp
  FROM ({CURRENT_CITIES_SQL}) WHERE pop_gdp IS NOT NULL) WHERE rank <= 3
"""

GDP_SCALE_ANOMALIES_SQL = f"""
WITH t AS (SELECT city_code, state, city, CAST({GDP_SQL} AS DOUBLE) AS gdp, pop_gdp, gdp_capita
  FROM ({CURRENT_CITIES_SQL})),
u AS (SELECT *, gdp_capita / (gdp * 1000.0 / CAST(pop_gdp AS DOUBLE)) AS ratio
  FROM t WHERE gdp > 0 AND pop_gdp > 0 AND gdp_capita > 0)
SELECT * FROM u WHERE ratio >= 100 OR ratio <= 0.01
"""

STATE_GDP_REPAIRED_SQL = f"""
WITH t AS (SELECT state, {GDP_SQL} AS gdp, pop_gdp, gdp_capita FROM ({CURRENT_CITIES_SQL})),
r AS (SELECT *, CASE WHEN gdp > 0 AND pop_gdp > 0 AND gdp_capita > 0
    THEN gdp_capita / (CAST(gdp AS DOUBLE) * 1000 / pop_gdp) END AS ratio FROM t),
s AS (SELECT state, count(*) FILTER (ratio >= 100 OR ratio <= 0.01) AS repaired,
    CAST(sum(pop_gdp) AS BIGINT) AS pop_2016, CAST(sum(gdp) AS DOUBLE) AS gdp_2016,
    sum(CAST(gdp AS DOUBLE) * CASE WHEN ratio >= 100 THEN 1000 WHEN ratio <= 0.01 THEN 0.001 ELSE 1 END) AS gdp_repaired
  FROM r GROUP BY state)
SELECT *, gdp_repaired / nullif(pop_2016, 0) * 1000 AS gdp_capita FROM s
"""

CITY_STATS_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT city_code, delivered_at, reference_year, city, state, pop_gdp, post_offices, source_file
  FROM city_stats),
v AS (SELECT * FROM d WHERE NOT EXISTS (SELECT 1 FROM d AS o
  WHERE o.city_code = d.city_code AND o.delivered_at <= d.delivered_at AND (o.reference_year > d.reference_year
    OR (o.reference_year = d.reference_year AND o.delivered_at = d.delivered_at AND o.source_file < d.source_file))))
SELECT city_code, delivered_at AS valid_from,
  lead(delivered_at) OVER (PARTITION BY city_code ORDER BY delivered_at) AS valid_to,
  reference_year, city, state, pop_gdp, post_offices, source_file
FROM v
"""

NEAREST_BANK_BRANCH_SQL = f"""
WITH c AS (SELECT *, greatest(coalesce(bank_private, 0), coalesce(bank_public, 0)) > 0 AS bank
  FROM ({CURRENT_CITIES_SQL})),
p AS (SELECT a.city_code, b.city_code AS other, 2 * {EARTH_RADIUS_KM} * asin(sqrt(least(1.0,
    pow(sin(radians(b.latitude - a.latitude) / 2), 2) + cos(radians(a.latitude)) * cos(radians(b.latitude))
    * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS km
  FROM c AS a, c AS b WHERE NOT a.bank AND b.bank
    AND a.latitude + a.longitude + b.latitude + b.longitude IS NOT NULL),
n AS (SELECT city_code, arg_min(other, (km, other)) AS bank_city_code, min(km) AS distance_km
  FROM p GROUP BY city_code)
SELECT city_code, state, city, bank_city_code, distance_km FROM c LEFT JOIN n USING (city_code) WHERE NOT bank
"""

DUPLICATE_CITY_ROWS_SQL = """
SELECT city_code, reference_year, delivered_at, source_file, copies FROM (
  SELECT *, count(*) AS copies FROM city_stats GROUP BY ALL) WHERE copies >= 2
"""

NATIONAL_ROLLUP_SQL = f"""
SELECT CASE WHEN grouping(state) = 1 THEN 'national' ELSE 'state' END AS level, state,
  count(*) AS cities, CAST(sum(pop_gdp) AS BIGINT) AS pop_2016, CAST(sum(post_offices) AS BIGINT) AS post_offices_ct
FROM ({CURRENT_CITIES_SQL}) GROUP BY ROLLUP (state)
"""

STATE_SECTOR_MIX_SQL = f"""
WITH p AS (SELECT state, gva_main, count(*) AS cities FROM ({CURRENT_CITIES_SQL}) GROUP BY state, gva_main)
SELECT state, gva_main, cities, cities / sum(cities) OVER (PARTITION BY state) * 100.0 AS share_pct FROM p
"""

RURAL_URBAN_BREAKDOWN_SQL = f"""
SELECT state, rural_urban, count(*) AS cities, CAST(sum(pop_gdp) AS BIGINT) AS pop_2016
FROM ({CURRENT_CITIES_SQL}) GROUP BY state, rural_urban
"""

TOURISM_REGION_SUMMARY_SQL = f"""
SELECT state, tourism_region, count(*) AS cities, CAST(sum(hotels) AS BIGINT) AS hotels,
  CAST(sum(beds) AS BIGINT) AS beds, min(tourism_category) AS best_category
FROM ({CURRENT_CITIES_SQL}) WHERE tourism_region IS NOT NULL GROUP BY state, tourism_region
"""

IDHM_WEIGHTED_BY_STATE_SQL = f"""
SELECT state, count(*) FILTER (WHERE idhm IS NOT NULL AND pop_resident IS NOT NULL) AS cities_used,
  {", ".join(f"sum({p} * pop_resident) FILTER (WHERE {p} IS NOT NULL AND pop_resident IS NOT NULL) / nullif(CAST(sum(pop_resident) FILTER (WHERE {p} IS NOT NULL AND pop_resident IS NOT NULL) AS DOUBLE), 0) AS {p}" for p in IDHM_PARTS)}
FROM ({CURRENT_CITIES_SQL}) GROUP BY state
"""

BANKS_PER_100K_SQL = f"""
SELECT state, CAST(sum(coalesce(bank_private, 0) + coalesce(bank_public, 0)) AS BIGINT) AS banks,
  CAST(sum(pop_gdp) AS BIGINT) AS pop_2016,
  CAST(sum(coalesce(bank_private, 0) + coalesce(bank_public, 0)) AS DOUBLE)
    / nullif(CAST(sum(pop_gdp) AS DOUBLE), 0) * 100000.0 AS banks_100k_inh
FROM ({CURRENT_CITIES_SQL}) GROUP BY state
"""

RESTATEMENT_IMPACT_SQL = f"""
WITH cur AS ({CURRENT_CITIES_SQL}),
first AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY city_code ORDER BY delivered_at) AS rn FROM city_stats) WHERE rn = 1)
SELECT cur.state, count(*) AS cities,
  count(*) FILTER (WHERE cur.delivered_at <> first.delivered_at) AS restated,
  CAST(sum(first.pop_gdp) AS BIGINT) AS pop_first, CAST(sum(cur.pop_gdp) AS BIGINT) AS pop_current,
  CAST(sum(cur.pop_gdp) AS BIGINT) - CAST(sum(first.pop_gdp) AS BIGINT) AS delta
FROM cur JOIN first USING (city_code) GROUP BY cur.state
"""

CITY_STATS_INGEST_SQL = f"""
SELECT city_code, city, state, reference_year, delivered_at, source_file, {GDP_SQL} AS gdp, {AREA_SQL} AS area_km2
FROM city_stats
WHERE (gdp_text IS NULL OR regexp_matches(gdp_text, {_BLANK}) OR {GDP_SQL} IS NOT NULL)
  AND (area_text IS NULL OR regexp_matches(area_text, {_BLANK}) OR {AREA_SQL} IS NOT NULL)
"""

CITY_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f.name}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {f.name} IS NULL) AS nulls, "
    + (f"count(*) FILTER (WHERE regexp_matches({f.name}, {_BLANK})) AS blanks"
       if isinstance(f.dataType, T.StringType) else "CAST(0 AS BIGINT) AS blanks")
    + " FROM city_stats"
    for f in CITY_STATS_SCHEMA.fields)

CITY_INGEST_QUALITY_SQL = f"""
WITH t AS (SELECT source_file,
  gdp_text IS NOT NULL AND NOT regexp_matches(gdp_text, {_BLANK}) AND {GDP_SQL} IS NULL AS bad_gdp,
  area_text IS NOT NULL AND NOT regexp_matches(area_text, {_BLANK}) AND {AREA_SQL} IS NULL AS bad_area
  FROM city_stats)
SELECT source_file, count(*) AS rows, count(*) FILTER (WHERE NOT bad_gdp AND NOT bad_area) AS clean,
  count(*) FILTER (WHERE bad_gdp) AS bad_gdp, count(*) FILTER (WHERE bad_area) AS bad_area
FROM t GROUP BY source_file
"""
