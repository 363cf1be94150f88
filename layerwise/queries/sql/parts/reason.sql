concat(
    if(age IS NULL, 'missing_age;', ''),
    if(sex IS NULL, 'missing_sex;', ''),
    if(cp IS NULL, 'missing_cp;', ''),
    if(trestbps IS NULL, 'missing_trestbps;', ''),
    if(chol IS NULL, 'missing_chol;', ''),
    if(fbs IS NULL, 'missing_fbs;', ''),
    if(restecg IS NULL, 'missing_restecg;', ''),
    if(thalach IS NULL, 'missing_thalach;', ''),
    if(exang IS NULL, 'missing_exang;', ''),
    if(oldpeak IS NULL, 'missing_oldpeak;', ''),
    if(slope IS NULL, 'missing_slope;', ''),
    if(ca IS NULL, 'missing_ca;', ''),
    if(thal IS NULL, 'missing_thal;', ''),
    if(target IS NULL, 'missing_target;', ''),
    if(sex NOT BETWEEN 0 AND 1, 'invalid_sex;', ''),
    if(cp NOT BETWEEN 0 AND 3, 'invalid_cp;', ''),
    if(fbs NOT BETWEEN 0 AND 1, 'invalid_fbs;', ''),
    if(restecg NOT BETWEEN 0 AND 2, 'invalid_restecg;', ''),
    if(exang NOT BETWEEN 0 AND 1, 'invalid_exang;', ''),
    if(slope NOT BETWEEN 0 AND 2, 'invalid_slope;', ''),
    if(ca NOT BETWEEN 0 AND 4, 'invalid_ca;', ''),
    if(thal NOT BETWEEN 0 AND 3, 'invalid_thal;', ''),
    if(target NOT BETWEEN 0 AND 1, 'invalid_target;', ''),
    if(age NOT BETWEEN 18 AND 100, 'out_of_range_age;', ''),
    if(trestbps NOT BETWEEN 50 AND 250, 'out_of_range_trestbps;', ''),
    if(chol NOT BETWEEN 50 AND 700, 'out_of_range_chol;', ''),
    if(thalach NOT BETWEEN 40 AND 250, 'out_of_range_thalach;', ''),
    if(oldpeak NOT BETWEEN 0 AND 10, 'out_of_range_oldpeak;', ''))
