"""Input table schemas and the key columns shared across jobs."""

# The items of an annual report, in report order.
ITEMS = "1 1A 1B 2 3 4 5 6 7 7A 8 9 9A 9B 10 11 12 13 14 15".split()
# The corresponding table column names and field names in the source JSON Lines files.
SECTIONS = [f"section_{item.lower()}" for item in ITEMS]
SOURCE_SECTIONS = [f"section_{item}" for item in ITEMS]

# Source dataset splits in read order. When a company has multiple filings for the same year,
# deduplication keeps the first one read.
SPLITS = ("train", "validation", "test")

PASSAGE_KEY = ["doc_id", "chunk_id"]
VARIABLE_QUERY_KEY = ["variable", "query_ord"]
COMPANY_YEAR_KEY = ["entity", "doc_year"]
# Identifies one value to extract. ``obs_year`` is the year of the figure, not the report year.
TASK_KEY = ["doc_id", "obs_year", "variable"]
RUN_TASK_KEY = ["run_id", *TASK_KEY]

TABLE_SCHEMAS = {
    "filings": (
        "doc_id long, split string, cik string, year string, company string, file_name string, "
        "landed_at timestamp, " + ", ".join(f"{name} string" for name in SECTIONS)
    ),
    "passages": "doc_id long, chunk_id long, cik string, year int, text string",
    "doc_annotations": "file_id long, doc_id long, saved_at timestamp, body string",
    "model_replies": (
        "reply_id long, run_id long, doc_id long, obs_year int, variable string, attempt int, "
        "model string, sent_at timestamp, latency_ms int, http_status int, content string"
    ),
    "run_requests": (
        "request_id long, cik string, year int, target_years string, requested_at timestamp"
    ),
    "doc_questions": (
        "question_id long, doc_id long, query_text string, top_k int, asked_at timestamp"
    ),
    "saved_searches": "search_id long, query_text string, year int, top_k int",
    "variable_specs": (
        "variable string, kind string, display_name string, tag string, anchors array<string>, "
        "excludes array<string>, system_msg string, template string, hint_early string, "
        "hint_late string"
    ),
    "variable_queries": "variable string, query_ord long, query_text string",
    "label_vocab": "variable string, label string",
    "documents": "doc_id long, text string",
    "benchmark": "item_id long, text string",
}
# Optional tables for a second corpus of free-form reports, whose wording varies by company.
TABLE_SCHEMAS["freeform_passages"] = TABLE_SCHEMAS["passages"]
TABLE_SCHEMAS["freeform_annotations"] = TABLE_SCHEMAS["doc_annotations"]
