-- uses: row_copies
SELECT symbol, timestamp::DATE AS day,
       sum(landed)::BIGINT AS n_landed, sum(served)::BIGINT AS n_served,
       sum(IF(landed > served, landed - served, 0))::BIGINT AS n_missing,
       sum(IF(served > landed AND landed > 0, served - landed, 0))::BIGINT AS n_surplus,
       sum(IF(landed = 0, served, 0))::BIGINT AS n_orphan
FROM row_copies GROUP BY ALL
