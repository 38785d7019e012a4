-- For every language and source: its distance to the other sources, and the terms it overuses (DuckDB dialect)
with docs as (
  select row_number() over () as id, coalesce(lang, '') as lang, coalesce(source, '') as source,
         regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') as terms
  from documents
), words as (
  select id, lang, source, unnest(terms) as term from docs
), kept as (
  select lang, term, count(*) as n from words group by lang, term having count(distinct id) >= 30
), langs as (
  select lang, sum(n)::hugeint + 5 * count(*) as total from kept group by lang
), groups as (
  select distinct lang, source from docs
), counted as (
  select w.lang, w.source, w.term, count(*) as n from words w join kept using (lang, term) group by all
), dense as (
  select g.lang, g.source, k.term, coalesce(c.n, 0)::hugeint as n, k.n as lang_n
  from groups g join kept k using (lang) left join counted c using (lang, source, term)
), totals as (
  select lang, source, sum(n) + 5 * count(*) as total from dense group by lang, source
), shares as (
  select d.lang, d.source, d.term, d.n, 1 + (1000000000 * (d.n + 5)) // t.total as p, 1 + (1000000000 * (d.lang_n::hugeint + 5)) // l.total as q
  from dense d join totals t using (lang, source) join langs l using (lang)
), pairs as (
  select a.lang, a.source, b.source as item, sum(abs(a.p - b.p)) as value
  from shares a join shares b on a.lang = b.lang and a.term = b.term and a.source <> b.source group by all
), every_pair as (
  select a.lang, a.source, 'pair' as part, b.source as item, coalesce(p.value, 0) as value
  from groups a join groups b on a.lang = b.lang and a.source <> b.source left join pairs p on p.lang = a.lang and p.source = a.source and p.item = b.source
), ranked as (
  select *, row_number() over (partition by lang, source, part order by value desc, item) as rank
  from (select * from every_pair union all select lang, source, 'term', term, p - q from shares where n > 0 and p > q)
)
select lang, source, part, item, value::bigint as value, rank::int as rank from ranked where part = 'pair' or rank <= 50
