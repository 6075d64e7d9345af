"""Command-line entry points for the typed ingests.

    python -m reportkit.cli ingest-cities --input IN --output OUT
    python -m reportkit.cli ingest-catalogue --input IN --output OUT

``OUT/table`` receives the clean rows and ``OUT/quarantine`` the rows or
values that did not parse (neither may exist yet); the row counts are printed
as JSON.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from reportkit.plans.catalogue import ingest_catalogue
from reportkit.plans.cities import ingest_cities

COMMANDS = {"ingest-cities": ingest_cities, "ingest-catalogue": ingest_catalogue}


def main(argv: list[str] | None = None) -> dict[str, int]:
    """Run one ingest command; return and print its row counts."""
    parser = argparse.ArgumentParser(prog="reportkit", description=__doc__.splitlines()[0])
    parser.add_argument("command", choices=sorted(COMMANDS))
    parser.add_argument("--input", required=True, help="Parquet deliveries to read")
    parser.add_argument("--output", required=True, help="folder for table/ and quarantine/")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"reportkit-{args.command}").getOrCreate()
    out = args.output.rstrip("/")
    counts = COMMANDS[args.command](spark, args.input, f"{out}/table", f"{out}/quarantine")
    print(json.dumps(counts))
    return counts


if __name__ == "__main__":
    main()
