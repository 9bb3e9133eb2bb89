-- Runs of minutes between a keyword's first and last row of the resolved series with no stored row.
with r as (
  select distinct keyword, "timestamp" as t from series_batches
), n as (
  select keyword, t, (select min(s.t) from r s where s.keyword = r.keyword and s.t > r.t) as following from r
)
select keyword, t + 60 as first_missing, following - 60 as last_missing, (following - t) // 60 - 1 as minutes
from n where following > t + 60
