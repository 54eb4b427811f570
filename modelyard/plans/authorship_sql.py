"""DuckDB reference SQL for the evaluation queries in :mod:`modelyard.plans.authorship`."""

WORD_LENGTH_SCORES_SQL = """
SELECT label, length(coalesce(text, '')) AS c, len(string_split(coalesce(text, ''), ' ')) AS words,
       c / (c + 5.5::DOUBLE * words) AS score, (score >= 0.5)::INT AS guess
FROM essays WHERE label IN (0, 1)
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH scored AS ({WORD_LENGTH_SCORES_SQL}), classes AS (
    SELECT class::VARCHAR AS row_name,
           coalesce(avg((label = class)::INT) FILTER (guess = class), 0) AS p,
           coalesce(avg((guess = class)::INT) FILTER (label = class), 0) AS r,
           if(p + r = 0, 0, 2 * p * r / (p + r)) AS f,
           count(*) FILTER (label = class) AS n
    FROM (SELECT *, unnest(list_distinct([label, guess])) AS class FROM scored) GROUP BY class
)
SELECT row_name, p AS "precision", r AS recall, f AS f1, n::BIGINT AS support,
       (SELECT avg((label = guess)::INT) FROM scored) AS accuracy
FROM (FROM classes
      UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f), sum(n) FROM classes
      UNION ALL SELECT 'weighted avg', weighted_avg(p, n), weighted_avg(r, n), weighted_avg(f, n), sum(n) FROM classes)
"""

THRESHOLD_COUNTS_SQL = f"""
SELECT row_number() OVER down AS point_no, threshold, sum(pos) OVER down AS tp, sum(neg) OVER down AS fp,
       nullif(sum(pos) OVER (), 0) AS positives, nullif(sum(neg) OVER (), 0) AS negatives
FROM (SELECT score AS threshold, sum(label) AS pos, sum(1 - label) AS neg FROM ({WORD_LENGTH_SCORES_SQL}) GROUP BY 1)
WINDOW down AS (ORDER BY threshold DESC)
"""

ROC_CURVE_SQL = f"""
WITH points AS (
    SELECT point_no, threshold, fp / negatives AS fpr, tp / positives AS tpr FROM ({THRESHOLD_COUNTS_SQL})
), strips AS (
    SELECT *, (fpr - lag(fpr) OVER w) * (tpr + lag(tpr) OVER w) / 2 AS area
    FROM (FROM points UNION ALL SELECT 0, NULL, 0 * max(fpr), 0 * max(tpr) FROM points)
    WINDOW w AS (ORDER BY point_no)
)
SELECT point_no, threshold, fpr, tpr, sum(area) OVER () AS auc FROM strips
"""

PRECISION_RECALL_CURVE_SQL = f"""
SELECT point_no, threshold, p AS "precision", recall, sum(p * gain) OVER () AS average_precision
FROM (SELECT *, tp / (tp + fp) AS p, tp / positives AS recall,
             (tp - lag(tp, 1, 0) OVER (ORDER BY point_no)) / positives AS gain
      FROM ({THRESHOLD_COUNTS_SQL}))
"""
