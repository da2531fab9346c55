count(*) FILTER (sentiment = 'positive') AS positive,
count(*) FILTER (sentiment = 'negative') AS negative,
count(*) FILTER (sentiment = 'neutral') AS neutral
