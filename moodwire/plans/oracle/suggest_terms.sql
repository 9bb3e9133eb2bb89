-- The 20 words most typical of each tracker's posts, by log-likelihood ratio.
with kept as (
  select row_number() over () as rid, id, author_id, text from posts where is_retweet = false and lower(lang) = 'en'
), terms as (
  select distinct tracker, term from (
    select tracker, lower(regexp_replace(unnest(string_split(tracker, ',')), '^[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g')) as term from trackers
  ) where term <> ''
), w as (
  select tracker, list_filter(string_split_regex(term, '\s+'), lambda x: x <> '') as words from terms
), members as (
  select distinct w.tracker, k.id from kept k join w on list_has_all(
    list_distinct(coalesce(regexp_extract_all(lower(replace(k.text, 'İ', 'i' || chr(775))), '[\p{L}\p{N}_]+'), [])), w.words)
), uses as (
  select distinct id, author_id, lower(replace(word, 'İ', 'i' || chr(775))) as word from (
    select id, author_id, unnest(regexp_extract_all(regexp_replace(text, 'https?://[^\s\p{Z}\x{85}\x{0b}]*', '', 'g'), '[\p{L}\p{Nd}_]+')) as word from kept)
), counted as (
  select m.tracker, u.word, count(distinct u.id) as posts,
         (select count(distinct id) from uses o where o.word = u.word) as with_word,
         (select count(*) from members o where o.tracker = m.tracker) as in_tracker,
         (select count(distinct id) from kept) as every
  from uses u join members m using (id)
  where not exists (select 1 from w where w.tracker = m.tracker and list_contains(w.words, u.word))
  group by m.tracker, u.word having count(distinct u.author_id) > 1
), cells as (
  select *, unnest([[posts, with_word * in_tracker], [with_word - posts, with_word * (every - in_tracker)],
                    [in_tracker - posts, (every - with_word) * in_tracker],
                    [every - with_word - in_tracker + posts, (every - with_word) * (every - in_tracker)]]) as cell
  from counted where posts / in_tracker > with_word / every
), scored as (
  select tracker, word, posts, round(2 * sum(case when cell[1] > 0 then cell[1] * ln(cell[1] * every / cell[2]) else 0 end), 6) as score
  from cells group by all
), ranked as (
  select *, row_number() over (partition by tracker order by score desc, word) as rank from scored
)
select tracker, rank::int as rank, word, posts, score from ranked where rank <= 20
