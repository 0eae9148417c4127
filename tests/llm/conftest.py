from hypothesis import HealthCheck, settings

# Disable timing checks, which are unreliable while Spark runs on the same machine.
settings.register_profile(
    "corpus", deadline=None, database=None, suppress_health_check=[HealthCheck.too_slow]
)
settings.load_profile("corpus")
