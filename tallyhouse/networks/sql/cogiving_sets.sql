WITH RECURSIVE supporters AS (
    SELECT year, filerid, list(DISTINCT zip || ':' || donor) AS people
    FROM ${sources.contribution_rows}
    WHERE is_individual AND donor IS NOT NULL
    GROUP BY year, filerid
    HAVING len(people) >= 8
), slates(year, members, people) AS (
    SELECT year, [filerid], people FROM supporters
    UNION ALL
    SELECT s.year, list_append(s.members, f.filerid), list_intersect(s.people, f.people)
    FROM slates s JOIN supporters f ON f.year = s.year AND f.filerid > s.members[-1]
    WHERE len(list_intersect(s.people, f.people)) >= 8
)
SELECT year, array_to_string(members, ',') AS filerids, len(members)::INT AS set_size, len(people) AS donors
FROM slates
WHERE len(members) >= 2
