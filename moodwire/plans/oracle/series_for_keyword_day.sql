-- One keyword's resolved minutes of one day.
select keyword, day, "timestamp", sentiment, weighted, "count"
from series_batches where keyword = 'harbor' and day = '20250308'
qualify row_number() over (partition by keyword, day, "timestamp" order by batch_id desc) = 1
