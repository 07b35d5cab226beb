from lakeload.bank import users


def test_phone_and_device_tokens_are_unique_per_run(spark, data_dir, monkeypatch):
    monkeypatch.setattr(
        users,
        "linked_groups",
        lambda edges_df, member_col, value_col: edges_df.select(value_col).dropna(),
    )
    first_tokens, second_tokens = (
        set(users.linked_user_groups(spark, data_dir).collect()) for _ in range(2)
    )
    assert len(first_tokens) == len(second_tokens) > 0
    assert first_tokens.isdisjoint(second_tokens)
