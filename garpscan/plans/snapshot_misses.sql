-- Current-window companies at {as_of} without a price on the snapshot day, and their latest earlier bar.
WITH {screen_metrics}
SELECT r.Code, s.d AS snapshot_date,
    (SELECT max(b.Date) FROM daily_bars b
     WHERE b.Code = r.Code AND b.Date >= a.e - 29 AND b.Date < s.d AND isodow(b.Date) <= 5) AS last_bar
FROM ratios r, snap s, anchor a
WHERE r.Price IS NULL
