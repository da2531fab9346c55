SELECT {{three_counts}} FROM sentiment_results
