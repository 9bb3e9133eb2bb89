-- Per tracker: post rows matched, kept (original English), with sentences, and their mean scores.
with lex as (
  select map_from_entries(list({'k': token, 'v': polarity})) as m from lexicon where token is not null and polarity is not null
), allp as (
  select row_number() over () as rid, *, coalesce(is_retweet = false and lower(lang) = 'en', false) as kept from posts
), terms as (
  select distinct tracker, term from (
    select tracker, lower(regexp_replace(unnest(string_split(tracker, ',')), '^[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g')) as term from trackers
  ) where term <> ''
), w as (
  select tracker, list_filter(string_split_regex(term, '\s+'), lambda x: x <> '') as words from terms
), matched as (
  select distinct a.rid, w.tracker as keyword
  from allp a join w on list_has_all(
    list_distinct(coalesce(regexp_extract_all(lower(replace(a.text, 'İ', 'i' || chr(775))), '[\p{L}\p{N}_]+'), [])), w.words)
), s as (
  select rid, kept,
    case when kept then coalesce(list_filter(list_transform(regexp_extract_all(replace(text, '#', ''), '[^.!?\n]+[.!?]*'),
      lambda p: regexp_replace(p, '^[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g')), lambda p: p <> ''), []) end as sents
  from allp
), x as (
  select s.*, list_transform(list_transform(sents, lambda t: regexp_extract_all(lower(replace(t, 'İ', 'i' || chr(775))), '[\p{L}\p{N}]+')),
    lambda toks: least(greatest(coalesce(list_sum(list_transform(toks, lambda tok, i:
      coalesce(lex.m[tok], 0) * case when i > 1 and toks[i - 1] in ('not', 'no', 'never') then -1 else 1 end)), 0), -2), 2)) as xs
  from s cross join lex
), ms as (
  select x.*, list_transform(xs, lambda xx: list_transform([0, 1, 2, 3, 4], lambda i: pow(2, 4 - abs(i - 2 - xx))::double)) as ws
  from x
), per_row as (
  select rid, kept, len(sents) as n,
    list_transform(ws, lambda wv: list_transform(wv, lambda e: e / list_sum(wv))) as mats
  from ms
), scored as (
  select rid, kept, n,
    case when n > 0 then list_sum(list_transform(mats, lambda m: m[list_position(m, list_max(m))] * (list_position(m, list_max(m)) - 3))) / n end as sentiment,
    case when n > 0 then list_sum(list_transform(mats, lambda m: m[1] * -2 + m[2] * -1 + m[3] * 0 + m[4] * 1 + m[5] * 2)) / n end as weighted
  from per_row
)
select t.keyword, count(*)::bigint as matched, count(case when p.kept then 1 end)::bigint as kept,
       count(case when p.n > 0 then 1 end)::bigint as with_sentences, avg(p.sentiment) as sentiment, avg(p.weighted) as weighted
from matched t join scored p using (rid) group by t.keyword
