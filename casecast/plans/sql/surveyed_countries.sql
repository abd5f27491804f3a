SELECT column_name AS country FROM (DESCRIBE mask_survey) WHERE column_name <> 'date_time'
