-- Each distinct batch time with its UTC day, hour and date-time keys.
select "timestamp",
       strftime(make_timestamp("timestamp" * 1000000), '%Y%m%d') as day,
       strftime(make_timestamp("timestamp" * 1000000), '%Y%m%d%H') as hour,
       strftime(make_timestamp("timestamp" * 1000000), '%Y-%m-%d %H:%M:%S') as datetime
from (select distinct "timestamp" from series_batches)
