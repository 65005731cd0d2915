"""Run one corpus query over the tables of a data folder."""

import argparse
from collections.abc import Sequence

from courseline.llm import queries
from courseline.session import build_session

_QUERIES = (
    queries.simhash_near_duplicates,
    queries.repeated_passages,
    queries.temperature_mixture,
    queries.language_model_scores,
    queries.toxicity_scores,
    queries.packed_sequences,
    queries.personal_data_spans,
    queries.embedding_near_duplicates,
    queries.license_labels,
    queries.nearest_vectors,
)


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = {query.__name__: query for query in _QUERIES}
    parser = argparse.ArgumentParser(
        prog="courseline.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name:28}{query.__doc__}" for name, query in queries_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("name", choices=queries_by_name, metavar="NAME")
    parser.add_argument(
        "--data", required=True, help="folder with the tables as NAME.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the result as Parquet"
    )
    args = parser.parse_args(argv)
    queries_by_name[args.name](build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
