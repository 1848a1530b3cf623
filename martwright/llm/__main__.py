"""Run a corpus query from the command line: `python -m martwright.llm`."""

from martwright.cli import main
from martwright.llm import queries

QUERIES = [
    queries.url_verdicts,
    queries.toxicity_scores,
    queries.archive_pages,
    queries.exact_copies,
    queries.near_copies,
    queries.repeated_bytes,
    queries.repeated_passages,
    queries.benchmark_overlap,
    queries.stored_tokens,
    queries.packed_pieces,
]

if __name__ == "__main__":
    main(queries={query.__name__: query for query in QUERIES})
