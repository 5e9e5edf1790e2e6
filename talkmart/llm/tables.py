"""Declared schemas of the corpus tables."""

from talkmart.schemas import Table

DOCUMENTS = Table(
    "documents",
    ("doc_id bigint", "text string", "lang string", "source string", "n_chars bigint"),
)

# Manual labels for a subset of the documents. Quality is 1 for good and 0 for bad.
LABELS = Table("labels", ("doc_id bigint", "quality bigint"))

# Benchmark items that must not appear in the training data.
BENCHMARK = Table("benchmark", ("item_id bigint", "text string"))

PAGES = Table("pages", ("page_id bigint", "url string", "html string"))
