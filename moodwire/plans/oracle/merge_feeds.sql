-- Each record of the listed topics once.
select key, value, topic, "partition", "offset", arrival from messages where topic in ('sentiment', 'sentiment-lab')
qualify row_number() over (partition by topic, "partition", "offset" order by arrival) = 1
