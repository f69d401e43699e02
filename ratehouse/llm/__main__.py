"""Run a corpus operator over a folder of tables and write the result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from ratehouse.llm import queries
from ratehouse.session import build_session

QUERIES = (
    queries.toxicity_scores,
    queries.personal_data_spans,
    queries.secret_spans,
    queries.simhash_components,
    queries.language_model_scores,
    queries.source_mix,
    queries.packed_pieces,
    queries.shard_slots,
    queries.nearest_neighbours,
    queries.top_inner_products,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one query, creating a session if ``spark`` is not given."""
    parser = ArgumentParser(prog="python -m ratehouse.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.add_argument(
            "data_dir", help="folder of documents, labels and embeddings"
        )
        subparser.add_argument("output", help="new folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(spark or build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
