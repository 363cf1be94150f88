age, trestbps, chol, thalach, oldpeak
