-- Hourly rollup pivoted by the keywords harbor and metrofare.
with r as (
  select * from series_batches
  qualify row_number() over (partition by keyword, day, "timestamp" order by batch_id desc) = 1
), h as (
  select keyword, strftime(make_timestamp("timestamp" * 1000000), '%Y%m%d%H') as datetime,
         sum("count")::bigint as "count",
         sum(case when sentiment is not null then "count" * sentiment end)::double / nullif(sum("count"), 0) as sentiment,
         sum(case when weighted is not null then "count" * weighted end)::double / nullif(sum("count"), 0) as weighted
  from r group by all
)
select datetime,
       sum(case when keyword = 'harbor' then "count" end)::bigint as harbor_count,
       sum(case when keyword = 'harbor' then sentiment end) as harbor_sentiment,
       sum(case when keyword = 'harbor' then weighted end) as harbor_weighted,
       sum(case when keyword = 'metrofare' then "count" end)::bigint as metrofare_count,
       sum(case when keyword = 'metrofare' then sentiment end) as metrofare_sentiment,
       sum(case when keyword = 'metrofare' then weighted end) as metrofare_weighted
from h where keyword in ('harbor', 'metrofare') group by datetime
