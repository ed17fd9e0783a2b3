"""CLI entry point for the corpus reports: ``python -m gondola.llm <report> <input folder> [options]``."""

from gondola.cli import main
from gondola.llm import queries

REPORTS = [
    queries.secret_report,
    queries.source_mix,
    queries.balanced_shards,
    queries.exact_top_k,
    queries.token_round_trip,
    queries.repeated_passages,
    queries.near_duplicate_groups,
    queries.toxicity_scores,
    queries.url_verdicts,
    queries.embedding_neighbours,
    queries.conversation_audit,
    queries.embedding_clusters,
    queries.repeated_lines,
]

if __name__ == "__main__":
    main(jobs={report.__name__: report for report in REPORTS})
