"""Command-line entry point for running a single operator on a corpus."""

from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence

from cartlake.llm import queries
from cartlake.session import build_session

JOBS = {
    "contamination": queries.benchmark_contamination,
    "near-duplicates": queries.near_duplicate_classes,
    "near-embeddings": queries.embedding_components,
    "repeats": queries.repeated_passages,
    "quality": queries.quality_scores,
    "toxicity": queries.toxicity_scores,
    "languages": queries.document_languages,
    "token-counts": queries.token_counts,
    "token-files": queries.stored_tokens,
    "packing": queries.packed_pieces,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        "cartlake.llm",
        description="Run an operator over a corpus and store its report as Parquet.",
        epilog="\n".join(f"{name}\n    {job.__doc__}" for name, job in JOBS.items()),
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=JOBS, metavar="NAME", help="one of the jobs listed below"
    )
    parser.add_argument(
        "--data", required=True, help="the folder that holds the corpus's tables"
    )
    parser.add_argument("--output", required=True, help="a new folder for the report")
    args = parser.parse_args(argv)
    JOBS[args.name](build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
