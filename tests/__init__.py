"""Library tests. All people, IDs and amounts created by the tests are synthetic."""
