-- Number of rows of the training logs.
SELECT count(*) AS n FROM bid_log
