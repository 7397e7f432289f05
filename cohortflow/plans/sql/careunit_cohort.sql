-- uses: labelled_stays
-- Labelled stays of admissions that passed through the medical ICU.
SELECT stay_id, hadm_id, readmitted_next
FROM labelled_stays
WHERE hadm_id IN (SELECT hadm_id FROM transfers
                  WHERE careunit = 'Medical Intensive Care Unit (MICU)')
