COLUMNS('^(age|sex|cp|trestbps|chol|fbs|restecg|thalach|exang|slope|ca|thal|target)\z')
