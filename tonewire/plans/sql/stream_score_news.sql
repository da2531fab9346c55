SELECT headline, sentiment, confidence, ingested_at, source FROM ({{stream_score_crash_recovery}})
