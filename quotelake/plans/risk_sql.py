"""SQL definitions of the exact (non-approximate) risk metrics."""

from quotelake.plans.common_sql import ALL_RETURNS, IS_CURRENCY_PAIR, RETURNS, utc_date

DAILY_VOLATILITY = f"""
SELECT pair, {utc_date("slot_start")} AS quote_date, CAST(count(*) AS INT) AS n_returns,
    sqrt(sum(log_return * log_return)) AS realized_volatility, max(abs(log_return)) AS max_abs_return
FROM {RETURNS} GROUP BY ALL
"""

EWMA_VOLATILITY = f"""
SELECT pair, slot_start, log_return, sqrt(list_reduce(
    list(log_return * log_return) OVER (PARTITION BY pair ORDER BY slot),
    lambda variance, square: 0.94 * variance + 0.06 * square)) AS volatility
FROM {RETURNS}
"""

CLIPPED_RETURN_BANDS = f"""
WITH RECURSIVE passes (pair, n_returns, n_rounds, kept) AS (
    SELECT pair, count(*), 0, list(log_return) FROM {ALL_RETURNS} GROUP BY pair HAVING count(*) >= 24
    UNION ALL
    SELECT pair, n_returns, n_rounds + 1,
        list_filter(kept, lambda x: abs(x - centre) <= 4 * spread) AS inliers
    FROM (SELECT *, list_avg(kept) AS centre, list_stddev_samp(kept) AS spread FROM passes)
    WHERE spread > 0 AND len(inliers) < len(kept))
SELECT pair, n_returns, n_rounds, len(kept) AS n_kept, list_min(kept) AS low_return,
    list_max(kept) AS high_return, list_stddev_samp(kept) AS kept_stddev
FROM passes QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY pair)
"""

BENCHMARK_BETA = f"""
WITH returns AS {RETURNS}
SELECT a.pair, count(*) AS n_slots,
    covar_samp(a.log_return, b.log_return) / nullif(var_samp(b.log_return), 0) AS beta,
    CASE WHEN var_samp(a.log_return) > 0 AND var_samp(b.log_return) > 0
        THEN corr(a.log_return, b.log_return) END AS correlation
FROM returns a JOIN returns b ON a.slot = b.slot AND b.pair = 'KORV-DALT'
GROUP BY a.pair HAVING count(*) >= 24
"""

MARKET_INDEX = f"""
SELECT quote_currency, slot_start, count(*) AS n_pairs, count(*) FILTER (move > 0) AS n_up,
    count(*) FILTER (move < 0) AS n_down,
    100 * exp(sum(avg(log_return)) OVER (PARTITION BY quote_currency ORDER BY slot_start))
        AS index_level
FROM (SELECT *, split_part(pair, '-', 2) AS quote_currency FROM {RETURNS} WHERE {IS_CURRENCY_PAIR})
GROUP BY quote_currency, slot_start
"""
