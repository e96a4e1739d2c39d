-- The factor rows of the model, with coefficients of three places.
SELECT * REPLACE (CAST(round(coefficient, 3) AS DECIMAL(28, 6)) AS coefficient)
FROM hcc_factor
WHERE model_version = 'CMS-HCC-V24'
