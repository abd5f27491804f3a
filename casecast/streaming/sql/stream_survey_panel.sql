-- uses: both_panels
SELECT * FROM both_panels
