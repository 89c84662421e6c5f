SELECT row_id, year, period, filerid, section, amount::DECIMAL(28, 2) AS amount,
       CASE WHEN amount <= 50 THEN 'unitemised'
            WHEN section IN ('IA', 'IC') THEN if(amount <= 250, 'IA', 'IC')
            ELSE if(amount <= 250, 'IB', 'ID') END AS expected_section
FROM ${sources.contribution_rows}
WHERE section IN ('IA', 'IB', 'IC', 'ID') AND amount > 0 AND section <> expected_section
