-- In the end the stream's table equals the batch result.
-- uses: daily_close
SELECT * FROM daily_close
