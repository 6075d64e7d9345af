"""Personal data in texts: sure patterns, and further spans that weak labellers agree on.

Addresses of mail and machines, card numbers and phone numbers in full form are always
found (``KINDS``). Looser forms are candidates only: written-out mail addresses, phone
numbers without a country code, card numbers with a wrong check digit, and names.

Three labellers vote on every span: its pattern, a gazetteer, and the words before it.
Nobody has labelled these texts, so expectation-maximisation estimates from the votes
alone how reliable each labeller is, and how likely each span is personal data. From these
chances a linear classifier learns, which also knows the word before a span. It decides on
the candidates.

Everything but the estimates is Spark SQL. These read one table of counts, of at most
``len(KINDS) * VOTES * WORDS`` rows whatever the number of texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reportkit.llm.storage import table
from reportkit.operators.reuse import stored

VOTES, WORDS = 27, 64
CONTEXT = 24
ROUNDS = 50
# The logarithm of the odds from which a candidate is added: about 7 to 3.
MARGIN = 0.85


@dataclass(frozen=True)
class Kind:
    """How one kind of personal data looks. All patterns are Java's; ``near`` ignores case.

    ``sure`` and ``loose`` find spans, in texts where the quicker ``sure_mark`` and ``loose_mark`` are
    found. ``listed`` is the gazetteer, as a pattern of spans that are in it, and ``near`` holds words
    that announce the kind.
    """

    name: str
    sure: str | None
    loose: str | None
    listed: str
    near: str
    sure_mark: str | None = None
    loose_mark: str | None = None


# Runs are matched from their first character and never given back, so a long run is read once.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         r"(?<![A-Za-z0-9._%+@-])[A-Za-z0-9._%+-]{1,64} ?[(\[]at[)\]] ?[A-Za-z0-9-]{1,63}"
         r"(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]{1,63}){1,4}(?![A-Za-z0-9@-])",
         r"[.)\] ](?:com|org|net|edu|gov|info|io|de|fr|es|it|pt|uk|eu|br|mx)$",
         "mail|e-mail|email|contact|write to|kontakt|correo|courriel", "@", r"[(\[]at[)\]]"),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", None,
         r"^(?:10|127|172|192)\.", "ip|host|server|address|adresse|serveur|servidor", r"[0-9]\.[0-9]++\."),
    Kind("card", r"[0-9](?:[ -]?[0-9]){12,}+", None,
         r"^(?:4|5 ?-?[1-5]|3 ?-?[47]|6 ?-?[05])", "card|visa|mastercard|amex|karte|tarjeta|carte"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]",
         r"(?<![0-9A-Za-z(+@._/=-])(?<![0-9)][ -])\(?[0-9]{2,4}\)?[ ./-][0-9]{3,4}[ .-][0-9]{3,4}(?![0-9]|[ .-][0-9])",
         r"^(?:\+(?:1|3[0-9]|4[0-9]|5[1-8])\b|\(?0)", "tel|phone|call|mobile|fax|telefon|teléfono|téléphone|anruf", r"\+"),
    Kind("name", None, r"(?<!\p{L})\p{Lu}\p{Ll}{1,20}(?: \p{Lu}\p{Ll}{1,20}){1,2}(?!\p{L})",
         # Frequent given names.
         "^(?:Alexander|Ana|Andrea|Anna|Antonio|Carlos|Carmen|Charles|Christian|Claire|Daniel|David|Elena|Elizabeth|"
         "Emma|Francisco|Hans|James|Jean|Jennifer|Johann|John|Jose|José|Juan|Julia|Karl|Laura|Luis|Maria|María|Marie|"
         "Mary|Michael|Michel|Miguel|Nicole|Patricia|Paul|Peter|Philippe|Pierre|Robert|Sarah|Sophie|Stefan|Susan|"
         "Thomas|Ursula|William) ", "mr|mrs|ms|dr|prof|herr|frau|señor|señora|monsieur|madame|mme|name"),
)
# Words before numbers and names that aren't personal.
ELSEWHERE = "version|isbn|issn|order|invoice|page|build|part|model|token|key|id|nr|no|street|university|the|der|die|das|la|le|el"


def located(text: Column, pattern: str, mark: str | None = None) -> Column:
    """All matches of ``pattern``: their ``start``, ``end``, ``text`` and the ``before`` of up to ``CONTEXT`` characters.

    Places are counted in code points. ``split`` gives the text between the matches, and so their places.
    Texts without ``mark`` are known to have none.
    """
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"))
    none = F.expr("named_struct('at', 0, 'found', CAST(array() AS array<struct<start:int,end:int,text:string,before:string>>))")

    def add(sum: Column, part: Column) -> Column:
        start = sum["at"] + F.length(part["gap"])
        end = start + F.length(part["hit"])
        return F.struct(end.alias("at"), F.array_append(sum["found"], F.struct(
            start.alias("start"), end.alias("end"), part["hit"].alias("text"),
            F.right(part["gap"], F.lit(CONTEXT)).alias("before"))).alias("found"))

    found = F.aggregate(F.filter(parts, lambda p: p["hit"].isNotNull()), none, add, lambda sum: sum["found"])
    return F.when(text.rlike(mark or pattern), found).otherwise(none["found"])


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether the check digit of a card number is right."""
    doubled = F.transform(F.split(F.reverse(number), ""), lambda d, k: d.cast("int") * (1 + k % 2))
    return F.aggregate(doubled, F.lit(0), lambda sum, d: sum + F.when(d > 9, d - 9).otherwise(d)) % 10 == 0


def is_sure(kind: str, text: Column) -> Column:
    """Whether a match of the sure pattern is certainly of its kind."""
    length = F.length(digits(text))
    if kind == "ip":
        return F.forall(F.split(text, r"\."), lambda p: F.ltrim(p, F.lit("0")).rlike("^(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.when(length.between(13, 19), passes_luhn(digits(text))).otherwise(False)
    return length.between(9, 15) if kind == "phone" else F.lit(True)


def spans_of(text: Column, number: int) -> Column:
    """The spans of one kind with their votes: each labeller's is 0 against it, 1 undecided and 2 for it.

    The pattern votes for a sure span and against one that fails its check, and leaves looser forms open.
    """
    kind = KINDS[number]

    def judged(sure: Column, span: Column, unsure: int) -> Column:
        before = F.lower(span["before"])
        word = F.regexp_extract(before, r"(\p{L}+)[^\p{L}]*$", 1)
        near = F.when(before.rlike(rf"\b(?:{kind.near})\b[^\p{{L}}]{{0,3}}$"), 2).when(
            before.rlike(rf"(?:\b(?:{ELSEWHERE})\b[^\p{{L}}]{{0,3}}|[=#$€/_])$"), 0).otherwise(1)
        listed = F.when(span["text"].rlike(kind.listed), 2).otherwise(0 if kind.name == "name" else 1)
        return F.struct(
            F.lit(number).alias("kind"), span["start"].alias("start"), span["end"].alias("end"), sure.alias("sure"),
            (F.when(sure, 2).otherwise(unsure) * 9 + listed * 3 + near).alias("votes"),
            F.pmod(F.xxhash64(word), F.lit(WORDS)).cast("int").alias("word"))

    found = F.expr("CAST(array() AS array<struct<kind:int,start:int,end:int,sure:boolean,votes:int,word:int>>)")
    if kind.sure:
        full = F.transform(located(text, kind.sure, kind.sure_mark), lambda s: judged(is_sure(kind.name, s["text"]), s, 0))
        # A card number of the right length with a wrong check digit stays as a candidate.
        fits = F.filter(full, lambda s: s["sure"] | (F.lit(kind.name == "card") & (s["end"] - s["start"] < 24)))
        found = F.concat(found, fits)
    if kind.loose:
        found = F.concat(found, F.transform(located(text, kind.loose, kind.loose_mark), lambda s: judged(F.lit(False), s, 1)))
    return found


def estimate(counts: np.ndarray) -> np.ndarray:
    """How likely spans of each combination of votes are personal data, from their ``counts`` alone.

    Labellers are taken to err independently. Each starts as right four times in five, which
    weighs like ten votes, and stays better than chance, so that the classes can't change sides.
    """
    sides = np.stack(np.unravel_index(np.arange(VOTES), (3, 3, 3))) - 1
    right = np.full(3, 0.8)
    for _ in range(ROUNDS):
        personal = 1 / (1 + np.exp(-np.log(right / (1 - right)) @ sides))
        agreed = np.where(sides > 0, personal, 1 - personal) * (sides != 0)
        right = np.clip((agreed @ counts + 8) / ((sides != 0) @ counts + 10), 0.55, 0.99)
    return personal


def fit(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the classifier for votes, and for words by kind, from ``counts`` by kind, votes and word."""
    personal = estimate(counts.sum(axis=(0, 2)))
    yes, no = (np.einsum("kvw,v->kw", counts, side) for side in (personal, 1 - personal))
    share = ((yes.sum(axis=1) + 1) / (counts.sum(axis=(1, 2)) + 2))[:, None]
    # Four spans with the kind's usual share are added to each word.
    words = (yes + 4 * share) / (no + 4 * (1 - share))
    return np.log(personal / (1 - personal)), np.log(words) - np.log(share / (1 - share))


def personal_data(docs: DataFrame) -> DataFrame:
    """Per row: ``doc_id`` and ``spans``, an array of ``kind``, ``start``, ``end`` and ``sure``.

    Places count code points, the end excluded. Spans are ordered by kind, as in ``KINDS``, and start.
    Sure ones may overlap those of another kind; added ones touch none of them. Null and empty texts
    have none. Repeated rows stay, each with its spans, and other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    found = stored(docs.select("doc_id", F.concat(*[spans_of(text, k) for k in range(len(KINDS))]).alias("spans")), "spans")
    counts = np.zeros((len(KINDS), VOTES, WORDS))
    for *cell, n in found.select(F.explode("spans").alias("s")).groupBy("s.kind", "s.votes", "s.word").count().collect():
        counts[tuple(cell)] = n
    by_votes, by_word = (F.lit(w.ravel().tolist()) for w in fit(counts))
    sure = F.filter("spans", lambda s: s["sure"])

    def added(span: Column) -> Column:
        score = F.get(by_votes, span["votes"]) + F.get(by_word, span["kind"] * WORDS + span["word"])
        return ~span["sure"] & (score > MARGIN) & ~F.exists(
            F.col("sure"), lambda s: (s["start"] < span["end"]) & (span["start"] < s["end"]))

    kept = found.withColumn("sure", sure).select("doc_id", F.concat("sure", F.filter("spans", added)).alias("spans"))
    names = F.lit([k.name for k in KINDS])
    return kept.select("doc_id", F.transform(F.array_sort("spans"), lambda s: F.struct(
        F.get(names, s["kind"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["sure"].alias("sure"))).alias("spans"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in the documents table: counts and a digest of the sure spans, and all spans as text."""
    found = personal_data(table(spark, folder, "documents"))
    sure = F.filter("spans", lambda s: s["sure"])

    def listed(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(sure, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *(count(k.name) for k in KINDS if k.sure),
                        F.sha2(listed(sure), 256).alias("base_sha256"), listed("spans").alias("spans"))
