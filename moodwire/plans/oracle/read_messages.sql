-- Each record of topic sentiment once.
select key, value, topic, "partition", "offset", arrival from messages where topic = 'sentiment'
qualify row_number() over (partition by topic, "partition", "offset" order by arrival) = 1
