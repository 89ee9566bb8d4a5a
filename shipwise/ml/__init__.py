"""Late-delivery features, boosted-tree models, metrics and tree SHAP."""
