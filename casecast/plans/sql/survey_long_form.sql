SELECT date_time, country, if(isnan(value), NULL, value) AS percent_wearing_mask
FROM mask_survey UNPIVOT INCLUDE NULLS (value FOR country IN (COLUMNS(* EXCLUDE (date_time))))
