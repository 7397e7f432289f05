-- Midpoint of each first-day laboratory range per stay.
SELECT stay_id,
       (CASE WHEN isnan(hemoglobin_min) THEN NULL ELSE hemoglobin_min END + CASE WHEN isnan(hemoglobin_max) THEN NULL ELSE hemoglobin_max END) / 2 AS hemoglobin,
       (CASE WHEN isnan(platelets_min) THEN NULL ELSE platelets_min END + CASE WHEN isnan(platelets_max) THEN NULL ELSE platelets_max END) / 2 AS platelets,
       (CASE WHEN isnan(wbc_min) THEN NULL ELSE wbc_min END + CASE WHEN isnan(wbc_max) THEN NULL ELSE wbc_max END) / 2 AS wbc,
       (CASE WHEN isnan(albumin_min) THEN NULL ELSE albumin_min END + CASE WHEN isnan(albumin_max) THEN NULL ELSE albumin_max END) / 2 AS albumin,
       (CASE WHEN isnan(aniongap_min) THEN NULL ELSE aniongap_min END + CASE WHEN isnan(aniongap_max) THEN NULL ELSE aniongap_max END) / 2 AS aniongap,
       (CASE WHEN isnan(bicarbonate_min) THEN NULL ELSE bicarbonate_min END + CASE WHEN isnan(bicarbonate_max) THEN NULL ELSE bicarbonate_max END) / 2 AS bicarbonate,
       (CASE WHEN isnan(bun_min) THEN NULL ELSE bun_min END + CASE WHEN isnan(bun_max) THEN NULL ELSE bun_max END) / 2 AS bun,
       (CASE WHEN isnan(calcium_min) THEN NULL ELSE calcium_min END + CASE WHEN isnan(calcium_max) THEN NULL ELSE calcium_max END) / 2 AS calcium,
       (CASE WHEN isnan(chloride_min) THEN NULL ELSE chloride_min END + CASE WHEN isnan(chloride_max) THEN NULL ELSE chloride_max END) / 2 AS chloride,
       (CASE WHEN isnan(creatinine_min) THEN NULL ELSE creatinine_min END + CASE WHEN isnan(creatinine_max) THEN NULL ELSE creatinine_max END) / 2 AS creatinine,
       (CASE WHEN isnan(glucose_min) THEN NULL ELSE glucose_min END + CASE WHEN isnan(glucose_max) THEN NULL ELSE glucose_max END) / 2 AS glucose,
       (CASE WHEN isnan(sodium_min) THEN NULL ELSE sodium_min END + CASE WHEN isnan(sodium_max) THEN NULL ELSE sodium_max END) / 2 AS sodium,
       (CASE WHEN isnan(potassium_min) THEN NULL ELSE potassium_min END + CASE WHEN isnan(potassium_max) THEN NULL ELSE potassium_max END) / 2 AS potassium,
       (CASE WHEN isnan(d_dimer_min) THEN NULL ELSE d_dimer_min END + CASE WHEN isnan(d_dimer_max) THEN NULL ELSE d_dimer_max END) / 2 AS d_dimer,
       (CASE WHEN isnan(inr_min) THEN NULL ELSE inr_min END + CASE WHEN isnan(inr_max) THEN NULL ELSE inr_max END) / 2 AS inr,
       (CASE WHEN isnan(alt_min) THEN NULL ELSE alt_min END + CASE WHEN isnan(alt_max) THEN NULL ELSE alt_max END) / 2 AS alt,
       (CASE WHEN isnan(alp_min) THEN NULL ELSE alp_min END + CASE WHEN isnan(alp_max) THEN NULL ELSE alp_max END) / 2 AS alp,
       (CASE WHEN isnan(ast_min) THEN NULL ELSE ast_min END + CASE WHEN isnan(ast_max) THEN NULL ELSE ast_max END) / 2 AS ast,
       (CASE WHEN isnan(amylase_min) THEN NULL ELSE amylase_min END + CASE WHEN isnan(amylase_max) THEN NULL ELSE amylase_max END) / 2 AS amylase,
       (CASE WHEN isnan(bilirubin_total_min) THEN NULL ELSE bilirubin_total_min END + CASE WHEN isnan(bilirubin_total_max) THEN NULL ELSE bilirubin_total_max END) / 2 AS bilirubin_total,
       (CASE WHEN isnan(bilirubin_direct_min) THEN NULL ELSE bilirubin_direct_min END + CASE WHEN isnan(bilirubin_direct_max) THEN NULL ELSE bilirubin_direct_max END) / 2 AS bilirubin_direct,
       (CASE WHEN isnan(bilirubin_indirect_min) THEN NULL ELSE bilirubin_indirect_min END + CASE WHEN isnan(bilirubin_indirect_max) THEN NULL ELSE bilirubin_indirect_max END) / 2 AS bilirubin_indirect,
       (CASE WHEN isnan(ck_cpk_min) THEN NULL ELSE ck_cpk_min END + CASE WHEN isnan(ck_cpk_max) THEN NULL ELSE ck_cpk_max END) / 2 AS ck_cpk,
       (CASE WHEN isnan(ck_mb_min) THEN NULL ELSE ck_mb_min END + CASE WHEN isnan(ck_mb_max) THEN NULL ELSE ck_mb_max END) / 2 AS ck_mb,
       (CASE WHEN isnan(ggt_min) THEN NULL ELSE ggt_min END + CASE WHEN isnan(ggt_max) THEN NULL ELSE ggt_max END) / 2 AS ggt
FROM first_day_lab
