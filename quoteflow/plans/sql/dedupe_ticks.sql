-- One row per trade id: its earliest delivery.
WITH deduped AS (
  SELECT tick_id, first.symbol AS symbol, first.ts AS ts, first.price AS price, first.size AS size,
         first.venue AS venue, first.cond AS cond, first.received_at AS received_at
  FROM (SELECT tick_id, min({'received_at': received_at, 'symbol': symbol, 'ts': ts, 'price': price,
                             'size': size, 'venue': venue, 'cond': cond}) AS first
        FROM ticks GROUP BY tick_id)
)
SELECT tick_id, symbol, ts, price, size, venue, cond, received_at FROM deduped
