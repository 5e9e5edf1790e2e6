"""The command line of the corpus queries: ``python -m talkmart.llm QUERY DATA_DIR [options]``."""

from talkmart import cli
from talkmart.llm import queries

_ALL_QUERIES = (
    queries.archived_pages,
    queries.page_texts,
    queries.quality_scores,
    queries.language_model_scores,
    queries.near_duplicate_groups,
    queries.paragraph_fingerprints,
    queries.changes_to_next,
    queries.benchmark_contamination,
    queries.secret_findings,
    queries.license_findings,
    queries.personal_data_findings,
    queries.benchmark_like_sample,
    queries.top_collocations,
    queries.token_digests,
)

if __name__ == "__main__":
    cli.main(jobs={query.__name__: query for query in _ALL_QUERIES})
