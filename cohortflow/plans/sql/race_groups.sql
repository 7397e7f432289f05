-- The 33-entry race text -> ethnicity group table.
SELECT * FROM (VALUES
    ('BLACK/AFRICAN AMERICAN', 'BLACK'), ('HISPANIC OR LATINO', 'HISPANIC'), ('WHITE', 'WHITE'),
    ('UNKNOWN', 'OTHER'), ('WHITE - BRAZILIAN', 'WHITE'), ('OTHER', 'OTHER'),
    ('HISPANIC/LATINO - PUERTO RICAN', 'HISPANIC'), ('ASIAN - SOUTH EAST ASIAN', 'ASIAN'),
    ('BLACK/CAPE VERDEAN', 'BLACK'), ('WHITE - EASTERN EUROPEAN', 'WHITE'),
    ('WHITE - OTHER EUROPEAN', 'WHITE'), ('HISPANIC/LATINO - CUBAN', 'HISPANIC'),
    ('UNABLE TO OBTAIN', 'OTHER'), ('BLACK/CARIBBEAN ISLAND', 'BLACK'), ('WHITE - RUSSIAN', 'WHITE'),
    ('ASIAN', 'ASIAN'), ('ASIAN - ASIAN INDIAN', 'ASIAN'), ('PATIENT DECLINED TO ANSWER', 'OTHER'),
    ('BLACK/AFRICAN', 'BLACK'), ('ASIAN - CHINESE', 'ASIAN'), ('MULTIPLE RACE/ETHNICITY', 'OTHER'),
    ('HISPANIC/LATINO - SALVADORAN', 'HISPANIC'), ('HISPANIC/LATINO - HONDURAN', 'HISPANIC'),
    ('NATIVE HAWAIIAN OR OTHER PACIFIC ISLANDER', 'OTHER'),
    ('HISPANIC/LATINO - DOMINICAN', 'HISPANIC'), ('HISPANIC/LATINO - COLUMBIAN', 'HISPANIC'),
    ('AMERICAN INDIAN/ALASKA NATIVE', 'OTHER'), ('PORTUGUESE', 'WHITE'),
    ('HISPANIC/LATINO - GUATEMALAN', 'HISPANIC'), ('SOUTH AMERICAN', 'HISPANIC'),
    ('HISPANIC/LATINO - CENTRAL AMERICAN', 'HISPANIC'), ('HISPANIC/LATINO - MEXICAN', 'HISPANIC'),
    ('ASIAN - KOREAN', 'ASIAN')
) AS t(race, ethnicity)
