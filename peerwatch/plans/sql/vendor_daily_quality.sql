SELECT VendorID, pickup_date, count(*) AS raw_rows, count_if(should_quarantine) AS quarantined_rows,
  count_if(quality_warning_codes <> '') AS warned_rows, count_if(should_quarantine) / count(*) AS quarantine_rate
FROM evaluated GROUP BY VendorID, pickup_date
