-- uses: apply_user_function
SELECT row_id, date_key FROM apply_user_function
