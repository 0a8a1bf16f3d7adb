, hours AS (SELECT range AS hour_start FROM range(TIMESTAMP '2026-05-04 00:00:00',
                                                 TIMESTAMP '2026-05-11 00:00:00', INTERVAL 1 HOUR))
SELECT s.topic, s."partition", h.hour_start,
       (SELECT min(r."offset") FROM records r
        WHERE r.topic = s.topic AND r."partition" = s."partition"
          AND r."timestamp" >= h.hour_start) AS "offset"
FROM snapshot s, hours h
