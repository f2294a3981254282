"""``python -m quadrant.llm TABLES QUERY OUTPUT`` writes a corpus query's result as Parquet."""

import argparse
from collections.abc import Sequence

from quadrant.llm import queries
from quadrant.queries import get_module_queries
from quadrant.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = get_module_queries(queries)
    parser = argparse.ArgumentParser(prog="quadrant.llm")
    parser.add_argument(
        "tables", help="a folder with documents, embeddings or pages.parquet"
    )
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args(argv)
    queries_by_name[args.query](build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
