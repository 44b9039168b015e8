WITH u AS (SELECT DISTINCT record_id, part_id FROM part_usage WHERE part_id IS NOT NULL AND record_id IS NOT NULL AND quantity > 0),
c AS (SELECT part_id, count(*) AS n FROM u GROUP BY part_id),
p AS (SELECT a.part_id AS part_a, b.part_id AS part_b, count(*) AS visits FROM u a JOIN u b ON a.record_id = b.record_id AND a.part_id < b.part_id GROUP BY ALL HAVING count(*) >= 5)
SELECT part_a, part_b, visits, visits::DOUBLE * (SELECT count(DISTINCT record_id) FROM u) / (a.n::DOUBLE * b.n) AS lift
FROM p JOIN c a ON part_a = a.part_id JOIN c b ON part_b = b.part_id
