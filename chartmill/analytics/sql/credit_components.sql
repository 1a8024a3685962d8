-- Components by transitive closure.
-- uses: credit_pairs
WITH RECURSIVE reach (src, dst) AS (
    SELECT src, dst FROM credit_pairs
    UNION
    SELECT r.src, p.dst FROM reach r JOIN credit_pairs p ON p.src = r.dst
)
SELECT src AS performer, min(dst) AS component, count(*) AS component_size,
       (SELECT count(*) - 1 FROM credit_pairs p WHERE p.src = reach.src) AS partners
FROM reach GROUP BY src
