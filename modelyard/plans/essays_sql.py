"""DuckDB reference SQL for the queries in :mod:`modelyard.plans.essays`."""

from modelyard.operators.text_features import (
    FIRST_PERSON_PRONOUNS,
    DISCOURSE_MARKERS,
    HEDGE_WORDS,
    STYLE_FEATURES,
)
from modelyard.plans.essays import PLOTTED_FEATURES

TOKEN_PATTERN = r"'[\pL\pN]+'"
WORD_PATTERN = r"'[^\pZ\t-\r\x1c-\x1f\x85]+'"

CLEANED_TEXT_SQL = """
SELECT essay_id,
       regexp_replace(replace(lower(coalesce(text, '')), chr(10), ' '), '[[:punct:]]', '', 'g') AS cleaned_text
FROM essays
"""

LABEL_DISTRIBUTION_SQL = """
SELECT label, count(*) AS n_essays, count(*) / sum(count(*)) OVER () AS share
FROM essays WHERE label IS NOT NULL GROUP BY label
"""

VOCABULARY_FEATURES_SQL = f"""
SELECT essay_id,
       if(len(words) = 0, 0, len(list_distinct(words)) / len(words)) AS distinct_share,
       words[list_position(lengths, list_max(lengths))] AS longest_word
FROM (SELECT essay_id, regexp_extract_all(coalesce(text, ''), {WORD_PATTERN}) AS words, [length(w) FOR w IN words] AS lengths
      FROM essays)
"""

TFIDF_WEIGHTS_SQL = f"""
WITH held AS (
    SELECT essay_id, term, count(*) AS n
    FROM (SELECT essay_id, unnest(regexp_extract_all(cleaned_text, {TOKEN_PATTERN})) AS term FROM ({CLEANED_TEXT_SQL}))
    WHERE length(term) >= 2 GROUP BY ALL
), frequent AS (
    SELECT term, count(*) AS df FROM held GROUP BY term ORDER BY sum(n) DESC, term LIMIT 100
), raw AS (
    SELECT essay_id, term, term_index, n * (ln((1 + (SELECT count(*) FROM essays)) / (1 + df)) + 1) AS w
    FROM held JOIN (SELECT *, row_number() OVER (ORDER BY term) - 1 AS term_index FROM frequent) USING (term)
)
SELECT essay_id, term, term_index::INT AS term_index, w / sqrt(sum(w * w) OVER (PARTITION BY essay_id)) AS weight
FROM raw
"""

HASHED_EMBEDDINGS_SQL = f"""
WITH digests AS (
    SELECT essay_id,
           md5(unnest(regexp_extract_all(lower(regexp_replace(text, '[[:punct:]]', '', 'g')), {TOKEN_PATTERN}))) AS digest
    FROM essays
), cells AS (
    SELECT essay_id, ('0x' || digest[1:8])::BIGINT % 384 AS place, 1 - 2 * (('0x' || digest[9])::INT % 2) AS sign
    FROM digests
    UNION ALL
    SELECT essay_id, unnest(range(384)), 0 FROM essays
), sums AS (
    SELECT essay_id, place, sum(sign) AS v, sqrt(sum(v * v) OVER (PARTITION BY essay_id)) AS norm
    FROM cells GROUP BY essay_id, place
)
SELECT essay_id, list(if(norm = 0, 0, v / norm) ORDER BY place) AS embedding FROM sums GROUP BY essay_id
"""

REVIEW_TOKENS_SQL = f"""
SELECT review_id, category, unnest(regexp_extract_all(lower(text), {TOKEN_PATTERN})) AS term
FROM reviews WHERE category IN ('pos', 'neg')
"""

TERM_FREQUENCY_SQL = f"""
SELECT term, occurrences, if(place <= 2000, place, NULL)::INT AS vocabulary_rank
FROM (SELECT term, count(*) AS occurrences, row_number() OVER (ORDER BY count(*) DESC, term) AS place
      FROM ({REVIEW_TOKENS_SQL}) GROUP BY term)
"""

VOCABULARY_SQL = (
    f"SELECT term FROM ({TERM_FREQUENCY_SQL}) WHERE vocabulary_rank IS NOT NULL"
)

VOCABULARY_PRESENCE_SQL = f"""
SELECT review_id, category, coalesce(terms, []) AS terms
FROM reviews LEFT JOIN (
    SELECT review_id, list(DISTINCT term ORDER BY term) AS terms
    FROM ({REVIEW_TOKENS_SQL}) JOIN ({VOCABULARY_SQL}) USING (term) GROUP BY review_id
) USING (review_id)
WHERE category IN ('pos', 'neg')
"""

SENTIMENT_MODEL_SQL = f"""
WITH sizes AS (
    SELECT category, count(*) AS n_reviews, (count(*) + 0.5) / sum(count(*) + 0.5) OVER () AS prior
    FROM reviews WHERE category IN ('pos', 'neg') GROUP BY category
), cells AS (
    SELECT *, unnest((SELECT list(term) FROM ({VOCABULARY_SQL}))) AS term FROM sizes
), counts AS (
    SELECT term, category, n_reviews, prior, count(DISTINCT review_id) AS n_with,
           n_reviews + if(bool_and(n_with = n_reviews) OVER (PARTITION BY term), 0.5, 1) AS d
    FROM cells LEFT JOIN ({REVIEW_TOKENS_SQL}) USING (term, category) GROUP BY term, category, n_reviews, prior
)
SELECT term, category, n_reviews, n_with,
       (n_with + 0.5) / d AS p_present, (n_reviews - n_with + 0.5) / d AS p_absent, prior
FROM counts
"""

SENTIMENT_SCORES_SQL = f"""
WITH model AS (
    SELECT *, if(category = 'pos', 1, -1) AS sign FROM ({SENTIMENT_MODEL_SQL})
), evidence AS (
    SELECT essay_id, sum(sign * ln(p_present / p_absent) ORDER BY term, sign) AS odds
    FROM (SELECT DISTINCT essay_id, unnest(regexp_extract_all(cleaned_text, {TOKEN_PATTERN})) AS term
          FROM ({CLEANED_TEXT_SQL})) JOIN model USING (term)
    GROUP BY essay_id
), wordless AS (
    SELECT CASE count(DISTINCT category) WHEN 0 THEN 0 WHEN 1 THEN max(sign) * 1e300
           ELSE sum(sign * ln(p_absent)) + 2 * avg(sign * ln(prior)) END
    FROM model
)
SELECT essay_id, tanh(((FROM wordless) + coalesce(odds, 0)) / 2) AS sentiment
FROM essays LEFT JOIN evidence USING (essay_id)
"""

STYLE_FEATURES_SQL = f"""
WITH parts AS (
    SELECT essay_id, sentiment, cleaned_text, coalesce(text, '') AS raw,
           regexp_extract_all(cleaned_text, {WORD_PATTERN}) AS words,
           [len(regexp_extract_all(s, {WORD_PATTERN})) FOR s IN regexp_split_to_array(raw, '[.!?]') IF s <> ''] AS sentences
    FROM essays JOIN ({CLEANED_TEXT_SQL}) USING (essay_id) JOIN ({SENTIMENT_SCORES_SQL}) USING (essay_id)
)
SELECT essay_id,
       length(cleaned_text)::INT AS char_count,
       len(words)::INT AS word_count,
       if(cleaned_text = '', 0, list_avg([length(w)::DOUBLE FOR w IN words])) AS avg_word_len,
       if(raw = '', 0, list_stddev_pop(sentences)) AS sentence_std,
       len(regexp_extract_all(raw, '[?]'))::INT AS question_marks,
       len(regexp_extract_all(raw, '[()]'))::INT AS parentheses,
       len(regexp_extract_all(raw, ';'))::INT AS semicolons,
       len([w FOR w IN words IF w IN {DISCOURSE_MARKERS}])::INT AS discourse_markers,
       sentiment,
       len([w FOR w IN words IF w IN {FIRST_PERSON_PRONOUNS}])::INT AS authorial_voice,
       len([w FOR w IN words IF w IN {HEDGE_WORDS}])::INT AS equivocal
FROM parts
"""

STYLE_VALUES_SQL = f"""
SELECT essay_id, label, unnest({list(STYLE_FEATURES)}) AS feature, unnest([{", ".join(STYLE_FEATURES)}]) AS v
FROM ({STYLE_FEATURES_SQL}) JOIN essays USING (essay_id)
"""

LABELLED_STYLE_VALUES_SQL = f"FROM ({STYLE_VALUES_SQL}) WHERE label IN (0, 1)"

CLASS_MEAN_DIFF_SQL = f"""
SELECT *, row_number() OVER (ORDER BY diff NULLS LAST, feature)::INT AS rank
FROM (SELECT feature, avg(v) FILTER (label = 0) AS mean_human, avg(v) FILTER (label = 1) AS mean_machine,
             mean_machine - mean_human AS diff
      FROM ({LABELLED_STYLE_VALUES_SQL}) GROUP BY feature)
"""

BOX_STATS_SQL = f"""
SELECT feature, label, len(vs) AS n, q1, median, q3,
       list_min(inside) AS whisker_low, list_max(inside) AS whisker_high, len(vs) - len(inside) AS n_outliers
FROM (
    SELECT *, [x FOR x IN vs IF x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)] AS inside
    FROM (SELECT feature, label, list(v) AS vs,
                 quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
          FROM ({LABELLED_STYLE_VALUES_SQL}) WHERE v IS NOT NULL GROUP BY feature, label)
)
"""

BINNED_STYLE_VALUES_SQL = f"""
SELECT *, if(high = low, 0, least(floor(20 * (v - low) / (high - low)), 19))::INT AS bin
FROM (SELECT *, min(v) OVER (PARTITION BY feature) AS low, max(v) OVER (PARTITION BY feature) AS high,
             list_position({list(PLOTTED_FEATURES)}, feature) AS place
      FROM ({LABELLED_STYLE_VALUES_SQL}) WHERE v IS NOT NULL AND feature IN {PLOTTED_FEATURES})
"""

HISTOGRAMS_SQL = f"""
SELECT feature, label, bin, low + bin * (high - low) / 20 AS bin_low, low + (bin + 1) * (high - low) / 20 AS bin_high,
       count(*) AS n
FROM ({BINNED_STYLE_VALUES_SQL}) GROUP BY ALL
"""

PAIR_DENSITY_SQL = f"""
WITH binned AS ({BINNED_STYLE_VALUES_SQL})
SELECT x.feature AS feature_x, y.feature AS feature_y, x.label, x.bin AS bin_x, y.bin AS bin_y, count(*) AS n
FROM binned x JOIN binned y ON x.essay_id = y.essay_id AND x.place < y.place GROUP BY ALL
"""

FEATURE_CORRELATIONS_SQL = f"""
WITH cells AS ({STYLE_VALUES_SQL})
SELECT feature_a, feature_b, count(x) AS n, if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM (SELECT a.feature AS feature_a, b.feature AS feature_b, a.v + 0 * b.v AS x, b.v + 0 * a.v AS y
      FROM cells a JOIN cells b USING (essay_id))
GROUP BY feature_a, feature_b
"""

LABEL_CORRELATION_SQL = f"""
SELECT *, row_number() OVER (ORDER BY correlation NULLS LAST, feature)::INT AS rank
FROM (SELECT feature,
             if(min(v) < max(v) AND count(DISTINCT label) FILTER (v IS NOT NULL) = 2, corr(v, label), NULL)
                 AS correlation
      FROM ({LABELLED_STYLE_VALUES_SQL}) GROUP BY feature)
"""
