-- uses: calendar_days
SELECT strftime(calendar_date, '%Y%m%d')::INT AS time_id,
       calendar_date,
       year(calendar_date)::SMALLINT AS year_no,
       quarter(calendar_date)::TINYINT AS quarter_no,
       month(calendar_date)::TINYINT AS month_no,
       day(calendar_date)::TINYINT AS day_no,
       dayofyear(calendar_date)::SMALLINT AS day_of_year,
       week(calendar_date)::TINYINT AS iso_week,
       isodow(calendar_date)::TINYINT AS weekday_no,
       dayname(calendar_date) AS weekday_name,
       fiscal_year::SMALLINT AS fiscal_year,
       fiscal_month::TINYINT AS fiscal_month,
       ((fiscal_month + 2) // 3)::TINYINT AS fiscal_quarter,
       isodow(calendar_date) >= 5 AS is_weekend,
       day(calendar_date) = 15 OR day(calendar_date) >= 28 AS is_payday,
       holiday IS NOT NULL AS is_holiday,
       coalesce(holiday, 'No Feriado') AS holiday_name,
       month_factor::FLOAT AS month_factor,
       holiday_factor::FLOAT AS holiday_factor,
       (month_factor * holiday_factor)::FLOAT AS season_factor
FROM calendar_days
