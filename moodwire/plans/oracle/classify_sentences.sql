-- Lexicon probabilities and predicted class of each sentence of kept posts.
with kept as (
  select * from posts where is_retweet = false and lower(lang) = 'en'
), s as (
  select id, list_filter(list_transform(regexp_extract_all(replace(text, '#', ''), '[^.!?\n]+[.!?]*'),
           lambda p: regexp_replace(p, '^[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g')),
           lambda p: p <> '') as sents
  from kept
), rows as (
  select id, (pos - 1)::int as position, sentence
  from (select id, unnest(sents) as sentence, generate_subscripts(sents, 1) as pos from s where len(sents) > 0)
), lex as (
  select map_from_entries(list({'k': token, 'v': polarity})) as m from lexicon where token is not null and polarity is not null
), scored as (
  select id, position, sentence, toks,
    least(greatest(coalesce(list_sum(list_transform(toks, lambda t, i:
      coalesce(lex.m[t], 0) * case when i > 1 and toks[i - 1] in ('not', 'no', 'never') then -1 else 1 end)), 0), -2), 2) as x
  from (select *, regexp_extract_all(lower(replace(sentence, 'İ', 'i' || chr(775))), '[\p{L}\p{N}]+') as toks from rows) cross join lex
), m as (
  select id, position, sentence,
    list_transform([0, 1, 2, 3, 4], lambda i: pow(2, 4 - abs(i - 2 - x))::double) as w from scored
)
select id, position, sentence, list_transform(w, lambda v: v / list_sum(w)) as matrix,
       (list_position(w, list_max(w)) - 1)::int as class
from m
