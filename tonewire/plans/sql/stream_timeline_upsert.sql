{{dashboard_sentiment_per_minute}}
