SELECT e.row_id AS expense_row_id, c.row_id AS cover_row_id, e.year, e.period, e.filerid, e.expamt
FROM expense e
LEFT JOIN filer c ON c.year = e.year AND c.period = e.period AND c.filerid = e.filerid
    AND abs(epoch_us(c.landed_at) - epoch_us(e.landed_at)) <= 86400000000
