"""DuckDB reference SQL for the queries in :mod:`modelyard.plans.prices`."""

CURRENT_BARS_SQL = r"""
SELECT ticker, bar_time, close_price, loaded_at
FROM (SELECT *, try_strptime(bar_date, ['%Y-%m-%d', '%m/%d/%Y', '%Y-%m-%d %H:%M:%S']) AS bar_time FROM price_bars)
WHERE regexp_full_match(bar_date, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?|\d\d?/\d\d?/\d{4}')
  AND bar_time IS NOT NULL AND isfinite(close_price)
QUALIFY row_number() OVER (PARTITION BY ticker, bar_time ORDER BY loaded_at DESC, close_price DESC) = 1
"""

PRICE_SERIES_SQL = f"SELECT ticker, bar_time, close_price FROM ({CURRENT_BARS_SQL})"

SCALED_SERIES_SQL = f"""
SELECT ticker, bar_time, if(max_close = min_close, 0, (close_price - min_close) / (max_close - min_close)) AS scaled,
       min_close, max_close
FROM (SELECT *, min(close_price) OVER w AS min_close, max(close_price) OVER w AS max_close
      FROM ({PRICE_SERIES_SQL}) WINDOW w AS (PARTITION BY ticker))
"""

WINDOWS_WITH_BOUNDS_SQL = f"""
SELECT *, if(window_no < floor(0.8 * windows), 'train', 'test') AS split
FROM (SELECT ticker, bar_time, row_number() OVER w - 61 AS window_no,
             list(scaled) OVER (w ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING) AS inputs, scaled AS target,
             count(*) OVER (PARTITION BY ticker) - 60 AS windows,
             min_close AS low, if(max_close = min_close, 1, max_close - min_close) AS span
      FROM ({SCALED_SERIES_SQL}) WINDOW w AS (PARTITION BY ticker ORDER BY bar_time))
WHERE window_no >= 0
"""

LAG_WINDOWS_SQL = f"SELECT ticker, bar_time, window_no, inputs, target, split FROM ({WINDOWS_WITH_BOUNDS_SQL})"

MOVING_AVERAGE_TRACES_SQL = f"""
SELECT ticker, if(split = 'train', 'Train ', 'Test ') || unnest(['Actual', 'Predicted']) AS trace, bar_time,
       unnest([target, list_avg(inputs)]) * span + low AS price
FROM ({WINDOWS_WITH_BOUNDS_SQL})
"""

LAST_VALUE_ERRORS_SQL = f"""
SELECT ticker, split, count(*) AS n_windows, avg((inputs[60] - target) ** 2) AS mse_scaled,
       avg(((inputs[60] - target) * span) ** 2) AS mse_price
FROM ({WINDOWS_WITH_BOUNDS_SQL}) GROUP BY ticker, split
"""

LEVEL_DETECTOR_FORECASTS_SQL = f"""
SELECT ticker, bar_time, split, len(firing)::INT AS n_spikes,
       (0.01 + coalesce(list_sum([0.02 + cos(j) / 1000 FOR j IN firing]), 0)) * span + low AS predicted
FROM (SELECT *, [j FOR j IN range(1, 51)
                 IF 1.01 - j / 50 + list_dot_product(inputs, [i / 1830 + sin(i * j) / 100 FOR i IN range(1, 61)]) > 1]
                AS firing
      FROM ({WINDOWS_WITH_BOUNDS_SQL}))
"""
