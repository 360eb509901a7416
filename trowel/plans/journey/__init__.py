"""Customer journey: the stage of each contract from signing to build completion."""
