"""DuckDB SQL equivalents of the price pattern queries."""

from tickloom.plans.ticks_sql import (
    SYMBOL_WINDOW,
    TICKS_WITH_SYMBOL,
    VALID_TICKS,
    windows,
)

TICK_MATCHES = f"""
SELECT symbol, seq AS a_seq, price AS a_price,
       lead(seq, 1) OVER w AS b_seq, lead(price, 1) OVER w AS b_price,
       lead(seq, 2) OVER w AS c_seq, lead(price, 2) OVER w AS c_price,
       lead(seq, 3) OVER w AS d_seq, lead(price, 3) OVER w AS d_price
FROM {TICKS_WITH_SYMBOL} {SYMBOL_WINDOW} QUALIFY d_seq IS NOT NULL
"""

RISING_RUNS = f"""
WITH steps AS (
    SELECT *, coalesce(price <= lag(price) OVER w, true) AS starts FROM {VALID_TICKS} {SYMBOL_WINDOW}
), runs AS (
    SELECT *, sum(starts::INT) OVER w AS run FROM steps {SYMBOL_WINDOW}
)
SELECT symbol, min(seq) AS start_seq, min(price) AS start_price, max(seq) AS end_seq,
       max(price) AS end_price, count(*) AS tick_count
FROM runs GROUP BY symbol, run HAVING count(*) >= 4
"""

RECOVERED_DIPS = f"""
WITH moved AS (
    SELECT * FROM {VALID_TICKS} {SYMBOL_WINDOW} QUALIFY price IS DISTINCT FROM lag(price) OVER w
), steps AS (
    SELECT *, lag(seq) OVER w AS from_seq, lag(price) OVER w AS from_price,
           price > lag(price) OVER w AS up
    FROM moved {SYMBOL_WINDOW} QUALIFY from_seq IS NOT NULL
), numbered AS (
    SELECT *, row_number() OVER w - row_number() OVER (PARTITION BY symbol, up ORDER BY seq) AS run
    FROM steps {SYMBOL_WINDOW}
), runs AS (
    SELECT symbol, up, min(from_seq) AS first_seq, arg_min(from_price, seq) AS first_price,
           max(seq) AS last_seq, arg_max(price, seq) AS last_price, count(*) AS steps
    FROM numbered GROUP BY symbol, up, run
)
SELECT f.symbol, f.first_seq AS start_seq, f.first_price AS start_price, f.last_seq AS low_seq,
       f.last_price AS low_price, r.last_seq AS end_seq, r.last_price AS end_price,
       f.steps AS falls, r.steps AS rises
FROM runs f JOIN runs r ON f.symbol = r.symbol AND f.last_seq = r.first_seq
WHERE NOT f.up AND f.steps >= 2 AND r.steps >= 2 AND r.last_price >= f.first_price
"""

TARGET_HITS = f"""
WITH ticks AS (
    SELECT *, row_number() OVER w AS n FROM {VALID_TICKS} {SYMBOL_WINDOW}
)
SELECT a.seq, a.symbol, a.price, min(b.seq) AS hit_seq, arg_min(b.price, b.seq) AS hit_price,
       min(b.n - a.n) AS ticks_waited
FROM ticks a JOIN ticks b ON a.symbol = b.symbol AND b.seq > a.seq AND b.price > a.price * 1.01e0
GROUP BY ALL
"""

ROBUST_RISES = f"""
WITH chunks AS (
    SELECT *, lag(seq, 15) OVER w AS first_seq
    FROM {windows(VALID_TICKS, 16)} {SYMBOL_WINDOW} QUALIFY n % 16 = 0
), sloped AS (
    SELECT *, list_sort(flatten(
        [[(prices[j] - prices[i]) / (j - i) FOR j IN range(i + 1, 17)] FOR i IN range(1, 16)]
    )) AS slopes
    FROM chunks
)
SELECT seq, symbol, price, first_seq, (slopes[60] + slopes[61]) / 2 AS slope
FROM sloped WHERE slope > 0
"""
