-- Uses: hcc_diagnosis_mapping, hcc_outranking
SELECT patient_id, hcc_code FROM hcc_diagnosis_mapping
EXCEPT
SELECT patient_id, lower FROM hcc_diagnosis_mapping JOIN hcc_outranking ON higher = hcc_code
