SELECT DATE '2026-03-13' - n::INT AS as_of_date FROM range(30) t(n)
