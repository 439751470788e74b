-- How many spellings each canonical country has among the feeds' aliases.
CREATE TABLE alias_counts USING parquet AS
  SELECT canonical_name, count(*) AS aliases, count(DISTINCT alias) AS distinct_aliases
  FROM warehouse.country_name_mapping GROUP BY canonical_name;
CREATE TABLE alias_coverage USING parquet AS
  SELECT c.id, c.name, c.iso3, coalesce(a.aliases, 0) AS aliases, coalesce(a.distinct_aliases, 0) AS distinct_aliases,
         a.canonical_name IS NULL AS without_alias
  FROM warehouse.country_data c LEFT JOIN alias_counts a ON c.name = a.canonical_name;
DROP TABLE alias_counts;
