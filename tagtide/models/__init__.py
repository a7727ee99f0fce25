"""ML models. Feature engineering and training run on the cluster; only coefficients are collected to the driver."""
