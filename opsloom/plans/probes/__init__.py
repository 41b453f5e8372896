"""Website probe monitoring: status, availability, outages and health."""
