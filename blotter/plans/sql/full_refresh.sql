WITH records AS {page_records}, offenses AS {cleaned_records}
SELECT * FROM {monthly_report}
