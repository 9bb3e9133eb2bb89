-- Resolved minute rows pivoted by the keywords harbor and metrofare.
with r as (
  select * from series_batches
  qualify row_number() over (partition by keyword, day, "timestamp" order by batch_id desc) = 1
), t as (
  select keyword, strftime(make_timestamp("timestamp" * 1000000), '%Y-%m-%d %H:%M:%S') as datetime,
         "count", sentiment::double as sentiment, weighted::double as weighted
  from r
)
select datetime,
       sum(case when keyword = 'harbor' then "count" end)::bigint as harbor_count,
       sum(case when keyword = 'harbor' then sentiment end) as harbor_sentiment,
       sum(case when keyword = 'harbor' then weighted end) as harbor_weighted,
       sum(case when keyword = 'metrofare' then "count" end)::bigint as metrofare_count,
       sum(case when keyword = 'metrofare' then sentiment end) as metrofare_sentiment,
       sum(case when keyword = 'metrofare' then weighted end) as metrofare_weighted
from t where keyword in ('harbor', 'metrofare') group by datetime
