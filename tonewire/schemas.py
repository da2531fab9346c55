"""Schemas of the tables that the jobs read and write, and result column length limits."""

CSV_LINES_SCHEMA = "file_id bigint, line_no bigint, raw_line string"
LABELLED_SENTENCES_SCHEMA = "sentence_id bigint, sentence string, sentiment string"
DOCUMENTS_SCHEMA = "doc_id bigint, text string"
STOP_WORDS_SCHEMA = "word string"

FEED_POLLS_SCHEMA = "poll_id bigint, session_id bigint, polled_at timestamp, http_status int, body string"
ARTICLES_SCHEMA = (
    "article_id bigint, headline string, timestamp_ms bigint, source string, "
    "first_seen timestamp, last_seen timestamp, sightings bigint, poll_id bigint, item_pos int"
)

LOG_POSITION_SCHEMA = "partition_id bigint, msg_offset bigint"
MESSAGES_SCHEMA = f"{LOG_POSITION_SCHEMA}, appended_at timestamp, value binary"
REJECTED_MESSAGES_SCHEMA = f"{MESSAGES_SCHEMA}, reason string"
NEWS_SCHEMA = f"{LOG_POSITION_SCHEMA}, appended_at timestamp, headline string, ingested_at bigint, source string"

RESULTS_SCHEMA = "headline string, sentiment string, confidence double, ingested_at bigint, source string"
RESULT_COLUMNS = ("headline", "sentiment", "confidence", "ingested_at", "source")
POSITIONED_RESULTS_SCHEMA = f"{LOG_POSITION_SCHEMA}, {RESULTS_SCHEMA}"

SAVED_MODELS_SCHEMA = "model_id bigint, saved_at timestamp, class_labels array<string>, intercepts array<double>"
MODEL_WEIGHTS_SCHEMA = (
    "model_id bigint, bucket_no bigint, idf double, coefficients array<double>"
)
SCORED_ROWS_SCHEMA = (
    "row_id bigint, model_id bigint, headline string, ingested_at bigint, source string, "
    "true_label string, prediction double, probability array<double>"
)

# Column widths of the result table, in code points.
MAX_SENTIMENT_LENGTH = 20
MAX_SOURCE_LENGTH = 50

# Placeholder for a missing source or a prediction that does not map to a label.
UNKNOWN = "unknown"
# Source value assigned to replayed headlines.
REPLAY_SOURCE = "synthetic"
