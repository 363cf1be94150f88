coalesce(
    age BETWEEN 18 AND 100 AND trestbps BETWEEN 50 AND 250 AND chol BETWEEN 50 AND 700
    AND thalach BETWEEN 40 AND 250 AND oldpeak BETWEEN 0 AND 10
    AND sex BETWEEN 0 AND 1 AND cp BETWEEN 0 AND 3 AND fbs BETWEEN 0 AND 1
    AND restecg BETWEEN 0 AND 2 AND exang BETWEEN 0 AND 1 AND slope BETWEEN 0 AND 2
    AND ca BETWEEN 0 AND 4 AND thal BETWEEN 0 AND 3 AND target BETWEEN 0 AND 1,
    false)
