SELECT last_day(DATE '2024-01-01' + to_months(n::INT)) AS as_of_date FROM range(26) t(n)
