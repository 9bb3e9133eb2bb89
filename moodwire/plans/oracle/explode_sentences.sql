-- Accepted records of topic sentiment, each once, with their sentence entries read strictly.
with recs as (
  select * from messages where topic = 'sentiment'
  qualify row_number() over (partition by topic, "partition", "offset" order by arrival) = 1
), j as (
  select *, case when json_valid(value) and json_type(value) = 'OBJECT' then value end as doc from recs
), d as (
  select topic, "partition", "offset", key,
    case when json_type(doc, '$.keyword') = 'VARCHAR' then doc->>'$.keyword' end as keyword,
    case when json_type(doc, '$.sentiment') in ('BIGINT', 'UBIGINT', 'DOUBLE')
          and not isnan((doc->>'$.sentiment')::double) then (doc->>'$.sentiment')::double end as sentiment,
    case when json_type(doc, '$.weighted') in ('BIGINT', 'UBIGINT', 'DOUBLE')
          and not isnan((doc->>'$.weighted')::double) then (doc->>'$.weighted')::double end as weighted,
    case when json_type(doc, '$.sentences') = 'ARRAY' then json_extract(doc, '$.sentences[*]') end as items
  from j
), e as (
  -- each sentence entry as (text, index, matrix); entries that are not objects give nulls
  select topic, "partition", "offset", key, keyword, sentiment, weighted, items,
    list_transform(items, lambda x: {
      'text': case when json_type(x, '$.text') = 'VARCHAR' then x->>'$.text' end,
      'index': case when json_type(x, '$.index') in ('BIGINT', 'UBIGINT') then try_cast(x->>'$.index' as int) end,
      'matrix': case when json_type(x, '$.matrix') = 'ARRAY' then list_transform(json_extract(x, '$.matrix[*]'), lambda v:
                    case when json_type(v) in ('BIGINT', 'UBIGINT', 'DOUBLE') and not isnan(v::varchar::double) then v::varchar::double end) end
    }) as sents
  from d where keyword is not null
)
select topic, "partition", "offset", keyword, (pos - 1)::int as position, s.text as text, s.index as index, s.matrix as matrix
from (select *, unnest(sents) as s, generate_subscripts(sents, 1) as pos from e where len(sents) > 0)
