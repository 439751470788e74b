-- How many rows of each coded source carry each country code.
CREATE TABLE code_rows USING parquet AS
SELECT source, country_code, count(*) AS row_count
FROM (
  SELECT 'incidents' AS source, country_code FROM external_data.global_terrorism_db
  UNION ALL SELECT 'rankings', country_code FROM external_data.global_terrorism_index
  UNION ALL SELECT 'series', country_code FROM external_data.knoema_burglary
  UNION ALL SELECT 'series', country_code FROM external_data.knoema_crime
  UNION ALL SELECT 'series', country_code FROM external_data.knoema_homicide
  UNION ALL SELECT 'indicators', country_code FROM external_data.worldbank_crime_terror
) coded
GROUP BY source, country_code;

CREATE TABLE country_coverage USING parquet AS
SELECT country_code,
  coalesce(sum(row_count) FILTER (WHERE source = 'incidents'), 0) AS incidents,
  coalesce(sum(row_count) FILTER (WHERE source = 'rankings'), 0) AS rankings,
  coalesce(sum(row_count) FILTER (WHERE source = 'series'), 0) AS series,
  coalesce(sum(row_count) FILTER (WHERE source = 'indicators'), 0) AS indicators
FROM code_rows
GROUP BY country_code;

DROP TABLE code_rows;
